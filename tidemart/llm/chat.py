"""Conversations formatted for training: validated turns, one text, a loss mask.

A template says how turns are marked, which roles the model learns to speak,
and which role may follow which. The turn order is checked by a finite-state
machine over the roles. A formatted conversation is a list of segments, each
with a flag that says whether its text counts towards the loss.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.sources.tables import read_table


class Template(NamedTuple):
    """``before`` role ``between`` text ``after`` is one turn.

    Inside texts and roles a backslash goes after the first character of every
    control string, and one more where some are there already, so that no text
    can start or end a turn and the first form can be restored.
    """

    before: str
    between: str
    after: str
    learned: tuple[str, ...]
    start: str
    steps: Mapping[tuple[str, str], str]
    final: tuple[str, ...]

    @property
    def controls(self) -> tuple[str, ...]:
        return self.before, self.between.strip(), self.after.strip()


MARKED_ROLES = Template(
    before="<|",
    between="|>\n",
    after="</s>\n",
    learned=("assistant",),
    start="start",
    steps={
        ("start", "system"): "instructed",
        ("start", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
    final=("answered",),
)


def _literal(text: str) -> str:
    return f"\\Q{text}\\E"


def escaped(text: Column, template: Template) -> Column:
    """``text`` without control strings of the template."""
    for control in template.controls:
        first, rest = control[0], control[1:]
        text = F.regexp_replace(text, f"{_literal(first)}(\\\\*+)(?={_literal(rest)})", f"{first}\\\\$1")
    return text


def unescaped(text: Column, template: Template) -> Column:
    """What :func:`escaped` was given."""
    for control in reversed(template.controls):
        first, rest = control[0], control[1:]
        text = F.regexp_replace(text, f"{_literal(first)}\\\\(\\\\*+)(?={_literal(rest)})", f"{first}$1")
    return text


def _state_after(roles: Column, template: Template) -> Column:
    """The machine's state after ``roles``; null once a role may not follow."""
    steps = F.create_map(*[F.lit(x) for (state, role), then in template.steps.items() for x in (f"{state} {role}", then)])
    return F.aggregate(roles, F.lit(template.start), lambda state, role: F.try_element_at(steps, F.concat_ws(" ", F.coalesce(state, F.lit("")), role)))


def formatted(turns: DataFrame, template: Template = MARKED_ROLES) -> DataFrame:
    """One row per ``conv_id`` with ``segments`` (``text``, ``loss``), ``formatted`` and ``valid``.

    Rows are taken by ``turn``, nulls first; rows of the same turn by role and
    text, and repeated rows each count. Null roles and texts are empty. A
    conversation whose roles are out of order, or that doesn't end on an answer,
    is formatted all the same and marked as not valid.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(template.before), escaped(t["role"], template), F.lit(template.between))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t["text"], template).alias("text"), t["role"].isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.after).alias("text"), F.lit(False).alias("loss")),
        )

    state = _state_after(F.col("turns.role"), template)
    cut = talks.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), F.coalesce(state.isin(*template.final), F.lit(False)).alias("valid"))
    return cut.withColumn("formatted", F.array_join("segments.text", ""))


def read_back(talks: DataFrame, template: Template = MARKED_ROLES) -> DataFrame:
    """Add ``turns`` (``role``, ``text``) parsed from ``formatted``, and ``learned``, the text under the loss mask."""
    parts = F.transform(F.split("formatted", _literal(template.after)), lambda p: F.substring(p, len(template.before) + 1, 2**31 - 1))

    def turn(part: Column) -> Column:
        at = F.instr(part, template.between)
        role, text = F.substring(part, F.lit(1), at - 1), F.substring(part, at + len(template.between), F.length(part))
        return F.struct(unescaped(role, template).alias("role"), unescaped(text, template).alias("text"))

    whole = F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)
    under_loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template))
    return talks.withColumn("turns", whole).withColumn("learned", F.array_join(under_loss, ""))


def conversation_digests(turns: DataFrame, template: Template = MARKED_ROLES) -> DataFrame:
    """Counts and digests of what the formatted conversations hold, read back from them."""
    digest = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted(turns, template), template).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(digest, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`conversation_digests` of the table ``conversations``."""
    return conversation_digests(read_table(spark, data_dir, "conversations"))
