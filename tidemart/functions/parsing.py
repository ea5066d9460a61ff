"""Lenient parsing of raw id and date texts.

Raw ids arrive as text such as ``' 0042'``, ``'17.0'``, ``'ID-9'`` or ``'n/a'``.
They are read the way a lenient integer cast reads them: leading spaces are
skipped, an optional sign and the digits that follow are taken, and text with
no digits (or a value beyond 64 bits) becomes 0. Null stays null.

Dates arrive as ISO text, with times, in other layouts or empty. A date is the
leading ``yyyy-m-d`` of the space-trimmed text when it stands alone or is
followed by a space or ``T`` and names a day that exists; anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading integer of an id text: spaces, optional sign, digits.
ID_PREFIX = r"^ *([+-]?[0-9]+)"
# Leading calendar date of a date text, alone or followed by a space or T.
DATE_PREFIX = r"(?s)\A([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_digits(c: Column | str) -> Column:
    """The sign and digits an id text starts with, or empty text."""
    return F.regexp_extract(_col(c), ID_PREFIX, 1)


def parse_id(c: Column | str) -> Column:
    """Integer key of a raw id text (see module doc); null for null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(id_digits(c).try_cast("bigint"), F.lit(0).cast("bigint"))
    )


def id_is_junk(c: Column | str) -> Column:
    """True when the text has no leading integer or it does not fit 64 bits."""
    return id_digits(c).try_cast("bigint").isNull()


def id_is_clean(c: Column | str) -> Column:
    """True when the text is exactly the canonical digits of its parsed key."""
    c = _col(c)
    return c.rlike(r"^[0-9]+$") & (c == parse_id(c).cast("string"))


def parse_date(c: Column | str) -> Column:
    """Calendar date of a raw date text (see module doc); null when invalid."""
    head = F.regexp_extract(F.trim(_col(c)), DATE_PREFIX, 1)
    return F.try_to_date(head, "yyyy-M-d")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")
