"""Order statistics that stay distributed when one group holds most rows.

Two helpers back every median, percentile, rank and running share in the
package:

* ``exact_quantiles`` finds exact, linearly interpolated percentiles per
  group.  It never holds a group's values in one buffer: values are counted
  per (group, value), coarse value buckets locate the wanted ranks, and only
  the few buckets that contain them are sorted.
* ``running_totals`` numbers rows and accumulates sums in a global order.
  Rows are range-partitioned on the full sort key, each range is summed
  locally, and the totals of earlier ranges are added back, so no window runs
  over an unpartitioned table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.session import cut_lineage

# Sub-buckets per power of two in the value bucketing: 2**4 = 16 buckets per
# octave keeps each bucket within about 6% of its lower edge.
_MANTISSA_BITS = 4
_EXP_OFFSET = 1100  # above the largest binary exponent of a double (1023) plus subnormals


def value_bucket(v: Column) -> Column:
    """Order-preserving coarse code of a double: equal values share a code.

    The code is the sign, the binary exponent and the top mantissa bits, so
    ``a <= b`` implies ``bucket(a) <= bucket(b)``.  Rounding of ``log2`` near a
    power of two only moves a value to a neighbouring code in the right order,
    because the mantissa part is clamped.
    """
    a = F.abs(v)
    e = F.floor(F.log2(a))
    scale = 1 << _MANTISSA_BITS
    m = F.floor((a / F.pow(F.lit(2.0), e) - 1.0) * scale)
    m = F.least(F.greatest(m, F.lit(0)), F.lit(scale - 1))
    code = (e + _EXP_OFFSET) * scale + m + 1
    return (F.when(v == 0, F.lit(0))
            .when(v > 0, code)
            .otherwise(-code)).cast("long")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), times: str | None = None) -> DataFrame:
    """Exact percentiles of ``value`` per ``by`` group, with linear interpolation.

    For a group of ``n`` non-NULL values sorted ascending, probability ``p``
    gives ``v[lo] + (h - lo) * (v[hi] - v[lo])`` with ``h = (n - 1) * p``,
    ``lo = floor(h)`` and ``hi = ceil(h)`` (0-based), as in pandas and NumPy.

    Returns one row per (group, p): the ``by`` columns, ``p`` and ``value``
    (double).  NULL and NaN values are ignored; groups with no other value are absent.
    ``times`` names a column that tells how often a row's value occurs (default: once).
    """
    by = list(by)
    probs = [float(p) for p in probs]
    x = F.col(value).cast("double")
    vals = df.where(x.isNotNull() & ~F.isnan(x)).select(*by, x.alias("_v"), (F.col(times) if times else F.lit(1)).alias("_times"))
    # distinct values with their multiplicity: partial aggregation map-side,
    # shuffled on (group, value) so that a hot group is spread over tasks
    counts = vals.groupBy(*by, "_v").agg(F.sum("_times").alias("_c")) \
        .withColumn("_b", value_bucket(F.col("_v")))
    buckets = counts.groupBy(*by, "_b").agg(F.sum("_c").alias("_bc"))
    # per group: running count over buckets (rows per group <= number of buckets)
    wg = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    wb = wg.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumns({
        "_n": F.sum("_bc").over(wg),
        "_cum": F.sum("_bc").over(wb),
    })
    # the 0-based ranks needed for each probability
    ranks = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(p)
        ranks.append(F.struct(F.lit(i).alias("i"), F.lit("lo").alias("side"), F.floor(h).alias("r"), h.alias("h")))
        ranks.append(F.struct(F.lit(i).alias("i"), F.lit("hi").alias("side"), F.ceil(h).alias("r"), h.alias("h")))
    located = (buckets
               .withColumn("_t", F.explode(F.array(*ranks)))
               .where((F.col("_t.r") >= F.col("_cum") - F.col("_bc")) & (F.col("_t.r") < F.col("_cum")))
               .select(*by, "_b", "_n",
                       F.col("_t.i").alias("_i"), F.col("_t.side").alias("_side"),
                       F.col("_t.h").alias("_h"),
                       (F.col("_t.r") - (F.col("_cum") - F.col("_bc"))).alias("_local")))
    # sort only the buckets that hold a wanted rank
    needed = located.select(*by, "_b").distinct()
    inside = counts.join(needed, on=[*by, "_b"], how="left_semi")
    wv = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_vcum", F.sum("_c").over(wv))
    picked = located.join(inside, on=[*by, "_b"]).where(
        (F.col("_local") >= F.col("_vcum") - F.col("_c")) & (F.col("_local") < F.col("_vcum")))
    # with one probability, group on the groups alone so the result stays partitioned like them
    keys = [*by, "_i"] if len(probs) > 1 else list(by)
    out = picked.groupBy(*keys).agg(
        F.first("_h").alias("_h"),
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_hi"),
    )
    if len(probs) == 1:
        out = out.withColumn("_i", F.lit(0))
    frac = F.col("_h") - F.floor(F.col("_h"))
    interp = F.when(frac == 0, F.col("_lo")).otherwise(F.col("_lo") + frac * (F.col("_hi") - F.col("_lo")))
    p_col = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1)
    return out.select(*by, p_col.alias("p"), interp.alias("value"))


def fitted_row(df: DataFrame):
    """Evaluate a one-row aggregate and return it as a ``Row`` of parameters.

    Used where a second pass needs fitted constants (bounds, totals, a
    bandwidth): the aggregate runs once, and only its single row reaches the
    driver, as with any fitted model parameter.
    """
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected one aggregated row, got {len(rows)}")
    return rows[0]


def quantile_values(df: DataFrame, value: str, probs: Sequence[float], times: str | None = None) -> dict[float, float | None]:
    """Global exact percentiles as plain numbers (one small row per probability)."""
    got = {r["p"]: r["value"] for r in exact_quantiles(df, value, probs, times=times).collect()}
    return {float(p): got.get(float(p)) for p in probs}


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Exact median per group (middle values averaged); see ``exact_quantiles``."""
    return exact_quantiles(df, value, [0.5], by).select(*by, F.col("value").alias(name))


def running_totals(df: DataFrame, order: Sequence[Column], sums: Sequence[str] = (),
                   by: Sequence[str] = (), partitions: int | None = None,
                   rank_name: str = "rank") -> DataFrame:
    """Row number and inclusive running sums in a total order, per ``by`` group.

    ``order`` must make rows unique within a group (end it with a key) so that
    the result is deterministic.  Adds ``rank_name`` (1-based) and, for each
    column ``s`` in ``sums``, ``cum_<s>``.

    Rows are range-partitioned on ``by`` plus the order, which the range
    sampler splits evenly even when one group is hot.  The partitioned rows
    are checkpointed to shared storage so their ranges stay fixed, each range
    is summed locally, and offsets from the earlier ranges of the same group
    are added with a join over at most ``partitions`` x groups rows (broadcast
    when there are no groups).  Group columns must not be NULL.
    """
    by = list(by)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(b).asc_nulls_first() for b in by] + list(order)
    ranged = df.repartitionByRange(n_parts, *sort_key).withColumn("_pid", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    local_w = (Window.partitionBy("_pid", *by).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({
        "_lrank": F.row_number().over(Window.partitionBy("_pid", *by).orderBy(*order)),
        **{f"_l_{s}": F.sum(s).over(local_w) for s in sums},
    })
    part_tot = ranged.groupBy("_pid", *by).agg(
        F.count(F.lit(1)).alias("_pn"), *[F.sum(s).alias(f"_p_{s}") for s in sums])
    gw = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_tot.select(
        "_pid", *by,
        F.coalesce(F.sum("_pn").over(gw), F.lit(0)).alias("_on"),
        *[F.coalesce(F.sum(f"_p_{s}").over(gw), F.lit(0)).alias(f"_o_{s}") for s in sums])
    # without groups the offsets table has one row per range, a proven bound
    joined = local.join(F.broadcast(offsets) if not by else offsets, on=["_pid", *by])
    return joined.select(
        *[c for c in df.columns],
        (F.col("_lrank") + F.col("_on")).alias(rank_name),
        *[(F.col(f"_l_{s}") + F.col(f"_o_{s}")).alias(f"cum_{s}") for s in sums],
    )
