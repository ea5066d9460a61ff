"""Web addresses judged by allow and block rules for hosts and paths.

A rule holds for a host, its subdomains and all paths that start with its own.
With the labels of hosts in reverse order (``org.example``), a rule is an
interval of sorted keys: all that start with the rule's key. Intervals of rules
are nested or apart, so a sweep over the sorted keys needs to know only the last
rule that began and those around it: the stack of rules that may be open.

An address has a key for its host and for every domain above it, since a rule of
any of them may fit its path. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.session import checkpointed
from tidemart.sources.tables import read_table


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Host labels from the top domain down, a slash that no host holds, and the path."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """``key`` of every rule with ``stack``: the rule and all rules whose intervals hold it, longest key first.

    Of rules for the same host and path, blocking wins.
    """
    named = rules.select(_key(F.split("host", r"\."), F.col("path")).alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    once = named.groupBy("key").agg(F.max(F.struct("verdict", "rule")).alias("r")).select("key", "r.*")
    begins = once.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")).select("key", F.expr("substring(key, 1, n)").alias("outer"))
    around = begins.join(once.withColumnRenamed("key", "outer"), "outer")
    entry = F.struct(F.length("outer").alias("n"), F.col("outer").alias("key"), "rule", "verdict")
    return around.groupBy("key").agg(F.sort_array(F.collect_list(entry), asc=False).alias("stack"))


def _swept(keys: DataFrame, stacks: DataFrame) -> DataFrame:
    """``keys`` with the innermost rule that holds each ``key``, as ``found`` (null for none).

    Rules and keys are sorted together into ranges. A key sees the last rule
    before it in its range, or else the last one of an earlier range. Equal keys
    are told apart by ``id``, so a frequent one is spread over ranges.
    """
    spark = keys.sparkSession
    rows = keys.withColumn("stack", F.lit(None).cast(stacks.schema["stack"].dataType)).unionByName(stacks, allowMissingColumns=True)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    begun = F.col("stack").isNull()  # a rule comes before the keys equal to its own
    sorted_ = checkpointed(rows.repartitionByRange(ranges, "key", begun, "id").withColumn("range", F.spark_partition_id()))
    last = sorted_.groupBy("range").agg(F.max_by("stack", F.when(~begun, F.col("key"))).alias("stack"))
    carried = last.selectExpr("range", "last(stack, true) over (order by range rows between unbounded preceding and 1 preceding) carried")
    seen = sorted_.withColumn("begun", begun).withColumn("open", F.expr("last(stack, true) over (partition by range order by key, begun, id rows unbounded preceding)"))
    swept = seen.where("begun").join(F.broadcast(carried), "range")  # a row per range
    holding = F.filter(F.coalesce("open", "carried"), lambda r: F.col("key").startswith(r["key"]))
    return swept.select(*keys.columns, F.get(holding, F.lit(0)).alias("found"))


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """``host, path, rule, verdict`` for every row of ``pages``.

    The rule with the longest host and path wins; without one the verdict is
    ``default``. A null address, or one without ``://``, has an empty host and
    path, which no rule fits. Repeated rows are judged once and returned each.
    """
    seen = pages.groupBy(F.col(key).alias("page"), F.col(url).alias("url")).agg(F.count(F.lit(1)).alias("copies"))
    parsed = seen.select("page", "copies", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.xxhash64("page", "url").alias("id"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: _key(F.slice(labels, i, F.size(labels)), F.col("path")))
    found = _swept(parsed.withColumn("key", F.explode(domains)), rule_stacks(rules))
    best = F.max(F.struct("found.n", "found.rule", "found.verdict")).alias("best")
    result = found.groupBy("page", "id", "host", "path", "copies").agg(best)
    each = result.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select(F.col("page").alias(key), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Verdict of every row of ``pages``."""
    table = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    return judged(read_table(spark, data_dir, "pages").select("page_id", "url"), table)
