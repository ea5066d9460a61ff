"""Finding loads whose numbers are distributed unlike those of the weeks before.

Each load leaves one quantile sketch per numeric column. The sketches of four weeks
are merged and compared with the next load's, so history is never read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Size of a sketch: shares are right to about 0.4 % on each side.
SKETCH_SIZE = 800
# Equal shares into which each side is cut to compare them.
STEPS = 250
# Smallest distance reported as drift, and the weight of chance in small loads.
LEAST_DISTANCE, CHANCE = 0.1, 1.6


def load_profiles(rows: DataFrame, table: str) -> DataFrame:
    """Per load date and numeric column of a raw table: rows, values and a quantile sketch of the values."""
    columns = [f.name for f in rows.schema.fields if isinstance(f.dataType, (T.DecimalType, T.LongType))]
    measures = [F.struct(F.count(c).alias("n"), F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_SIZE).alias("sketch")).alias(c) for c in columns]
    days = rows.groupBy(F.col("_execution_date").alias("day")).agg(F.count(F.lit(1)).alias("row_count"), *measures)
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}.n").alias("value_count"), F.col(f"{c}.sketch").alias("sketch")) for c in columns]))
    return days.select(F.lit(table).alias("table_name"), "day", "row_count", named.alias("c")).select("table_name", "day", "row_count", "c.*")


def greatest_gap(one: str, other: str) -> Column:
    """Greatest difference between the shares that two sketches give to the values up to any number.

    Each side is cut into equal shares. Walking through the cuts of both in order of
    their values, the surplus of one side's cuts is the difference at that value.
    """
    middles = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])

    def cuts(sketch: str, step: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, middles), lambda x: F.struct(x.alias("x"), F.lit(step).alias("step")))

    def walk(seen: Column, cut: Column) -> Column:
        # Cuts at the same value count together, so the surplus is read when the value changes.
        surplus = F.when(cut["x"] > seen["x"], F.greatest(seen["most"], F.abs(seen["surplus"]))).otherwise(seen["most"])
        return F.struct(cut["x"].alias("x"), (seen["surplus"] + cut["step"]).alias("surplus"), surplus.alias("most"))

    start = F.struct(F.lit(float("-inf")).alias("x"), F.lit(0).alias("surplus"), F.lit(0).alias("most"))
    both = F.array_sort(F.concat(cuts(one, 1), cuts(other, -1)))
    return F.aggregate(both, start, walk, lambda seen: seen["most"] / F.lit(float(STEPS)))


def value_drift(profiles: DataFrame, days: int = 28) -> DataFrame:
    """Compare each load with those of the ``days`` calendar days before it.

    ``distance`` is the greatest difference between the two sides' shares of values up
    to any number (null if a side has no values), within 0.02.
    """
    keys = ["table_name", "column_name", "day"]
    usual = (
        profiles.withColumn("day", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))))
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("usual_rows"), F.sum("value_count").alias("usual_count"), F.kll_merge_agg_double("sketch").alias("usual"))
    )
    both = (F.col("value_count") > 0) & (F.col("usual_count") > 0)
    chance = F.sqrt(1 / F.col("value_count") + 1 / F.col("usual_count"))
    compared = profiles.join(usual, keys).withColumn("distance", F.when(both, greatest_gap("sketch", "usual")))
    return compared.select(
        "table_name", "column_name", "day", "value_count", "usual_count",
        (1 - F.col("value_count") / F.col("row_count")).alias("null_share"),
        (1 - F.col("usual_count") / F.col("usual_rows")).alias("usual_null_share"),
        "distance",
        F.when(both, F.col("distance") > LEAST_DISTANCE + CHANCE * chance).otherwise(False).alias("drifted"),
    )


def all_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several raw tables that have numeric columns."""
    numeric = {t: df for t, df in tables.items() if any(isinstance(f.dataType, (T.DecimalType, T.LongType)) for f in df.schema.fields)}
    return reduce(DataFrame.unionByName, [load_profiles(df, t) for t, df in numeric.items()])
