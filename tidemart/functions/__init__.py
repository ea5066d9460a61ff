"""Column expressions shared by the operators."""

from tidemart.functions.money import money_label, per_unit, plain_money_text
from tidemart.functions.parsing import (
    id_is_clean,
    id_is_junk,
    month_start,
    parse_date,
    parse_id,
)

__all__ = [
    "id_is_clean",
    "id_is_junk",
    "money_label",
    "month_start",
    "parse_date",
    "parse_id",
    "per_unit",
    "plain_money_text",
]
