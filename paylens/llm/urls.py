"""Allow and block rules for pages, matched by a sorted sweep.

A rule names a host and a start of the path; it fits the host and all its
subdomains.  Its key is the reversed host, a separator and the path start, so
the keys it covers form one interval, and intervals are either nested or apart.
A page has one key for each parent domain that rules may name.

Rules and page keys are sorted together, in ranges of even size.  The sweep
carries the stack of rules that were open at the last rule start: every rule
that covers a page key is on it.  The longest rule that fits wins.  One host
with a large part of all pages is spread over several ranges, because page ids
are part of the sort key.

Pages with a NULL url or one without ``://`` have an empty host and path and get
the default verdict.  Repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.session import cut_lineage

DEFAULT = "allow"
# (host, path start, verdict)
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_END = "\x01"  # sorts before every character of a host


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _stacks(rules: DataFrame) -> DataFrame:
    """Per rule key: the rules whose interval holds it, itself included, longest first."""
    keyed = rules.select(
        F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(_END), F.col("path")).alias("key"),
        F.concat("host", "path").alias("rule"), "verdict").groupBy("key").agg(F.min(F.struct("rule", "verdict")).alias("r"))
    starts = keyed.select("key", F.explode(F.expr("transform(sequence(1, length(key)), n -> substring(key, 1, n))")).alias("start"))
    outer = keyed.select(F.col("key").alias("start"), F.struct(F.length("key").alias("n"), F.col("key").alias("key"), "r.rule", "r.verdict").alias("rule"))
    return starts.join(outer, "start").groupBy("key").agg(F.sort_array(F.collect_list("rule"), asc=False).alias("stack"))


def judge(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = DEFAULT) -> DataFrame:
    """``key``, host, path, rule (NULL if none fits) and verdict of each page.

    ``rules`` has ``host``, ``path`` and ``verdict``; a repeated host and path
    counts once, with the smallest verdict.
    """
    spark = pages.sparkSession
    given = pages.select(F.col(f"`{key}`").alias("page"), F.col(f"`{url}`").alias("url")).groupBy("page", "url").agg(F.count(F.lit(1)).alias("n"))
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0  # labels in the longest rule host
    labels = F.reverse(F.split(host_of(F.col("url")), r"\."))
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(1, deepest)))),
                          lambda n: F.concat(F.array_join(F.slice("labels", F.lit(1), n), "."), F.lit(_END), F.col("path")))
    probes = given.withColumns({"labels": labels, "path": path_of(F.col("url"))}).select("page", "url", "n", F.explode(parents).alias("key"))
    stacks = _stacks(rules)
    events = stacks.select("key", F.lit(0).alias("kind"), "stack", *[F.lit(None).cast(t).alias(c) for c, t in probes.dtypes if c != "key"]).unionByName(
        probes.withColumns({"kind": F.lit(1), "stack": F.lit(None).cast(stacks.schema["stack"].dataType)}))
    order = ["key", "kind", "page", "url"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    swept = cut_lineage(events.repartitionByRange(ranges, *order).withColumn("part", F.spark_partition_id()))
    # what is open where a range begins: one row for each range
    opened = swept.where("kind = 0").groupBy("part").agg(F.max_by("stack", "key").alias("stack"))
    parts = spark.range(ranges).select(F.col("id").cast("int").alias("part")).join(opened, "part", "left")
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("stack", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (swept.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far)).where("kind = 1")
             .join(F.broadcast(carried), "part", "left")
             .withColumn("hit", F.get(F.filter(F.coalesce("stack", "carried"), lambda r: F.col("key").startswith(r["key"])), F.lit(0)))
             .groupBy("page", "url", "n")
             .agg(F.max(F.struct(F.length("hit.rule").alias("size"), F.col("hit.rule").alias("rule"), F.col("hit.verdict").alias("verdict"))).alias("best")))
    return found.select(F.explode(F.expr("sequence(1, n)")).alias("copy"), "*").select(
        F.col("page").alias(key), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(spark.read.parquet(f"{base_dir}/pages.parquet"), rules)
