"""Rendezvous hashing of record keys over weighted shards.

Every shard draws a number for every key; the record goes to the shard with the
best draw.  A new shard can only win records, never move them between the old
ones, so growing from ``n`` to ``n + 1`` equal shards moves about ``1 / (n + 1)``
of the records, all to the new shard.  A shard of weight two wins twice as many.

A NULL key has no identity of its own: such rows are dealt by ``instead``.
Repeated keys always share a shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import texts
from paylens.operators.ordered import running_totals

SHARDS = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard 0 to ``len(weights) - 1`` of a string key; a shard keeps its draws when others join."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11).cast("double")
        cost = -F.log((bits + 0.5) / F.lit(float(1 << 53))) / F.lit(float(weight))
        draws.append(F.struct(cost.alias("cost"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def shard(df: DataFrame, key: str, weights: Sequence[float], instead: Column | None = None, out: str = "shard") -> DataFrame:
    """Add int column ``out``; rows with a NULL key are dealt by ``instead`` (default: all in one shard)."""
    other = F.lit("") if instead is None else instead.cast("string")
    return df.withColumn(out, shard_of(F.coalesce(F.col(f"`{key}`").cast("string"), F.concat(F.lit("\0"), F.coalesce(other, F.lit("")))), weights))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and position of every document, and its shard if there were one more.

    Positions count from 0 without gaps in each shard, ordered by ``doc_id``.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = texts.documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = shard(docs, "doc_id", [1.0] * SHARDS, F.col("text_crc32"))
    dealt = shard(dealt, "doc_id", [1.0] * (SHARDS + 1), F.col("text_crc32"), "grown_shard")
    placed = running_totals(dealt, [F.col("doc_id"), F.col("text_crc32")], by=["shard"], rank_name="place")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("place") - 1).cast("long").alias("slot"), "grown_shard")
