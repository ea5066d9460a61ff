"""Grouping customer accounts into persons by shared contact details.

Accounts and contact values (normalised emails and phones) form a bipartite
graph; persons are its connected components. Labels propagate to the fixed
point: each value takes the least label of its accounts, each account the
least label of its values and then the label of the account its label names
(pointer jumping, so long chains settle in logarithmically many rounds).
Every round is a few aggregations and joins whose state is checkpointed to
the shared folder, so the lineage stays one round long and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import checkpointed


def normalised_phone(c) -> "F.Column":
    """Digits of a phone, after a ``+`` when the text starts with one; null when it has no digit."""
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, "[^0-9]", "")
    plus = F.when(F.ltrim(col).startswith("+"), F.lit("+")).otherwise(F.lit(""))
    return F.when(F.length(digits) > 0, F.concat(plus, digits))


def contact_links(staged_customers: DataFrame) -> DataFrame:
    """``(customer_id, node)`` pairs: one per non-empty email and normalised phone of an account."""
    email = staged_customers.where(F.col("email").isNotNull() & (F.col("email") != "")).select(
        "customer_id", F.concat(F.lit("email:"), "email").alias("node")
    )
    phone = staged_customers.select("customer_id", normalised_phone("phone").alias("p")).where(F.col("p").isNotNull())
    phone = phone.select("customer_id", F.concat(F.lit("phone:"), "p").alias("node"))
    return email.unionByName(phone).distinct()


def connected_accounts(staged_customers: DataFrame) -> DataFrame:
    """``customer_id, group_id, group_size``: group_id is the least account id of its person."""
    links = checkpointed(contact_links(staged_customers))
    labels = checkpointed(staged_customers.select("customer_id", F.col("customer_id").alias("label")).distinct())
    moved = True
    while moved:
        # Written before it is joined, so Spark can split a contact that very many accounts share.
        node_label = checkpointed(links.join(labels, "customer_id").groupBy("node").agg(F.min("label").alias("node_label")))
        offered = links.join(node_label, "node").groupBy("customer_id").agg(F.min("node_label").alias("offered"))
        proposed = checkpointed(
            labels.join(offered, "customer_id", "left").select(
                "customer_id", F.col("label").alias("old"), F.least("label", F.coalesce("offered", "label")).alias("proposed")
            )
        )
        # Pointer jumping: also take the label of the account one's label names, halving chain lengths.
        via = proposed.select(F.col("customer_id").alias("proposed"), F.col("proposed").alias("via"))
        updated = checkpointed(
            proposed.join(via, "proposed", "left").select(
                "customer_id",
                F.least("proposed", F.coalesce("via", "proposed")).alias("label"),
                (F.least("proposed", F.coalesce("via", "proposed")) < F.col("old")).alias("moved"),
            )
        )
        moved = not updated.where("moved").isEmpty()
        labels = updated.drop("moved")
    sizes = checkpointed(labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("group_id"), F.col("group_size").cast("bigint")
    )
