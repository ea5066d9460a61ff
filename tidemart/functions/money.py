"""Money arithmetic and money text.

Money is ``decimal(18,2)``; sums widen to ``decimal(28,2)``. Ratios round half
up to cents, the rounding Spark's ``round`` applies to decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
MONEY_WIDE = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def divide_half_up(num: Column, den: Column) -> Column:
    """``num / den`` for integers, rounded half up (away from zero on ties), exactly.

    ``(2 |num| + |den|) div 2 |den|`` is found with a decimal division and then
    corrected by its remainder, so no intermediate rounding can flip a
    quotient that lies just below a tie. Null when ``den`` is 0 or null.
    """
    wide = "decimal(38,0)"
    a, b = F.abs(num.cast(wide)), F.abs(den.cast(wide))
    top = (a * F.lit(2) + b).cast(wide)
    bottom = (b * F.lit(2)).cast(wide)
    guess = F.floor(F.try_divide(top, bottom)).cast(wide)
    rest = top - guess * bottom
    q = F.when(rest < 0, guess - 1).when(rest >= bottom, guess + 1).otherwise(guess)
    negative = (num < 0) != (den < 0)
    return F.when(b > 0, F.when(negative & (a > 0), -q).otherwise(q).cast(wide))


def per_unit(total: Column | str, count: Column | str, dtype: str = MONEY_SUM) -> Column:
    """``total / count`` rounded half up to cents, exactly; null when either is null or count is 0.

    ``total`` has two decimals; the division runs in integer cents
    (:func:`divide_half_up`), however large ``count`` grows.
    """
    total, count = _col(total), _col(count)
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    return (divide_half_up(cents, count) * F.lit(0.01).cast("decimal(3,2)")).cast(dtype)


def percent_half_up(part: Column | str, whole: Column | str, dtype: str = MONEY) -> Column:
    """``part / whole * 100`` rounded half up to 2 decimals, exactly, for two-decimal amounts."""
    part, whole = _col(part), _col(whole)
    hundredths = divide_half_up((part * F.lit(1_000_000)).cast("decimal(38,0)"), (whole * F.lit(100)).cast("decimal(38,0)"))
    return (hundredths * F.lit(0.01).cast("decimal(3,2)")).try_cast(dtype)


def plain_money_text(c: Column | str) -> Column:
    """``$1234.50``: dollar sign, exactly two decimals, no separators; null reads as 0."""
    amount = F.coalesce(F.round(_col(c).cast(MONEY_WIDE), 2), F.lit(0).cast(MONEY_WIDE))
    return F.concat(F.lit("$"), amount.cast("string"))


def money_label(c: Column | str) -> Column:
    """``$1,234.50`` with thousands separators; ``-$5.00`` for negatives; null reads as ``$0.00``."""
    amount = F.coalesce(F.round(_col(c).cast(MONEY_WIDE), 2), F.lit(0).cast(MONEY_WIDE))
    text = F.format_number(F.abs(amount), 2)
    return F.when(amount < 0, F.concat(F.lit("-$"), text)).otherwise(F.concat(F.lit("$"), text))
