"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import materialize


def roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links`` (``a``, ``b``).

    Each round hangs every component on its smallest neighbour, then follows
    these steps to their end, which at least halves the components that still
    have links.  A self-link keeps a node in the result.
    """
    edges = materialize(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    found = materialize(edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct(), "roots")
    while True:
        hung = materialize(edges.where("b < a").groupBy("a").agg(F.min("b").alias("b")), "steps")
        if hung.isEmpty():
            return found
        while True:
            up = hung.alias("x").join(hung.select(F.col("a").alias("b"), F.col("b").alias("top")), "b", "left")
            hung = materialize(up.select("a", F.coalesce("top", "b").alias("b"), F.col("top").isNotNull().alias("moved")), "steps")
            if hung.where("moved").isEmpty():
                break
            hung = hung.drop("moved")
        step = hung.select(F.col("a").alias("_from"), F.col("b").alias("_to"))

        def moved(df: DataFrame, column: str) -> DataFrame:
            return df.join(step, df[column] == step["_from"], "left").withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")

        found = materialize(moved(found, "root"), "roots")
        edges = materialize(moved(moved(edges, "a"), "b").where("a != b").distinct(), "links")
