"""Id and date parsing, money text, and row numbering on hand-written values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemart.functions import id_is_clean, id_is_junk, money_label, parse_date, parse_id, plain_money_text
from tidemart.operators.frames import with_group_rank, with_row_number

ID_CASES = [
    ("1", 1, True, False),
    ("01", 1, False, False),
    (" 0042", 42, False, False),
    ("12abc", 12, False, False),
    ("abc", 0, False, True),
    ("-3.9", -3, False, False),
    ("+7", 7, False, False),
    ("17.0", 17, False, False),
    ("ID-9", 0, False, True),
    ("#123", 0, False, True),
    ("n/a", 0, False, True),
    ("", 0, False, True),
    ("-", 0, False, True),
    ("99999999999999999999", 0, False, True),
    ("0", 0, True, False),
    ("\t5", 0, False, True),
    (None, None, None, None),
]


def test_id_parsing(spark):
    df = spark.createDataFrame([(c[0],) for c in ID_CASES], "s string")
    got = {r.s: (r.p, r.c, r.j) for r in df.select("s", parse_id("s").alias("p"), id_is_clean("s").alias("c"), id_is_junk("s").alias("j")).collect()}
    for text, key, clean, junk in ID_CASES:
        p, c, j = got[text]
        assert p == key, text
        if text is not None:
            assert (c, j) == (clean, junk), text


DATE_CASES = [
    ("2024-01-03", dt.date(2024, 1, 3)),
    (" 2024-01-03 ", dt.date(2024, 1, 3)),
    ("2024-1-3", dt.date(2024, 1, 3)),
    ("2024-01-03 10:11:12", dt.date(2024, 1, 3)),
    ("2024-01-03T10:11:12Z", dt.date(2024, 1, 3)),
    ("2024-02-30", None),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2023-02-29", None),
    ("13/02/2026", None),
    ("2024-01-03x", None),
    ("2024", None),
    ("", None),
    ("\t2024-01-03", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATE_CASES)
def test_date_parsing(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(parse_date("s").alias("d")).first()
    assert row.d == expected


def test_money_text(spark):
    values = [Decimal("1234.5"), Decimal("-5"), None, Decimal("1234567.891"), Decimal("0.005")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(28,3)")
    rows = df.select(plain_money_text("v").alias("p"), money_label("v").alias("l")).collect()
    assert [r.p for r in rows] == ["$1234.50", "$-5.00", "$0.00", "$1234567.89", "$0.01"]
    assert [r.l for r in rows] == ["$1,234.50", "-$5.00", "$0.00", "$1,234,567.89", "$0.01"]


def test_row_number_is_dense_and_ordered(spark):
    # One key holds most rows, so the ranges must split it.
    df = spark.range(0, 5000).select((F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 7)).alias("k"), F.col("id"))
    numbered = with_row_number(df, [F.col("k"), F.col("id")], "i", partitions=6)
    rows = sorted(numbered.collect(), key=lambda r: (r.k, r.id))
    assert [r.i for r in rows] == list(range(1, 5001))


def test_group_rank_matches_window(spark):
    from pyspark.sql import Window

    df = spark.range(0, 3000).select((F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 11)).alias("k"), (F.col("id") * 7919 % 1000).alias("v"), "id")
    order = [F.col("v").desc(), F.col("id")]
    got = with_group_rank(df, "k", order, "r").select("id", "r", "_group_rows")
    want = df.select("id", F.row_number().over(Window.partitionBy("k").orderBy(*order)).alias("r"), F.count(F.lit(1)).over(Window.partitionBy("k")).alias("_group_rows"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_per_unit_rounds_half_up_exactly_for_large_counts(spark):
    import random
    from decimal import ROUND_HALF_UP

    from tidemart.functions import per_unit

    rng = random.Random(5)
    rows = []
    for _ in range(500):
        n = rng.choice([1, 2, 3, 7, 10**5, 10**9 + 7, 3 * 10**11 + 1])
        k = rng.randint(-(10**6), 10**6)
        cents = (2 * k + 1) * n // 2 + rng.choice([-1, 0, 1])
        rows.append((Decimal(cents) / 100, n))
    rows += [(None, 3), (Decimal("1.00"), 0)]
    got = spark.createDataFrame(rows, "t decimal(28,2), n long").select("t", "n", per_unit("t", "n").alias("q")).collect()
    for r in got:
        if r.t is None or r.n == 0:
            assert r.q is None
            continue
        exact = (abs(r.t) / r.n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.q == (-exact if r.t < 0 else exact), (r.t, r.n)


def test_percent_half_up_matches_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP

    from tidemart.functions.money import percent_half_up

    rng = random.Random(9)
    rows = [(Decimal(rng.randint(-10**9, 10**9)) / 100, Decimal(rng.choice([1, -1]) * rng.randint(1, 10**10)) / 100) for _ in range(500)]
    rows += [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")), (Decimal("5.00"), Decimal("0.00"))]
    got = spark.createDataFrame(rows, "p decimal(28,2), w decimal(28,2)").select("p", "w", percent_half_up("p", "w", "decimal(38,2)").alias("q")).collect()
    for r in got:
        if r.w == 0:
            assert r.q is None
            continue
        exact = (abs(r.p) * 100 / abs(r.w)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.q == (-exact if (r.p < 0) != (r.w < 0) and r.p != 0 else exact), (r.p, r.w)


def test_date_followed_by_a_line_end_is_no_date(spark):
    from tidemart.functions.parsing import parse_date

    texts = ["2026-01-05", "2026-01-05\n", "2026-01-05\r", "2026-01-05 10:00\n"]
    got = [r.d is not None for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t").alias("d")).collect()]
    assert got == [True, False, False, True]
