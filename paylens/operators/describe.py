"""Distributions, mix, seasonality and year-over-year figures of payments.

Amounts are parsed from the raw text as in cleaning, and these operators
accept raw or cleaned rows.  Global statistics use the distributed exact
quantiles of ``paylens.operators.ordered``; per-bin and per-grid outputs
are built from small scaffolds (``spark.range``) joined to aggregates, never
from driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import hierarchy_leaf, normalize_name, parse_amount, parse_date, parse_year
from paylens.operators.ordered import fitted_row, quantile_values
from paylens.schema import CMS, TOTAL_TYPE, PaymentColumns
from paylens.session import cut_lineage


def with_amount(df: DataFrame, cols: PaymentColumns = CMS, name: str = "amount") -> DataFrame:
    """Add the parsed amount (decimal, NULL when invalid) of raw or cleaned rows."""
    return df.withColumn(name, parse_amount(F.col(cols.amount).cast("string")))


def top_values(df: DataFrame, column: str = CMS.nature, k: int = 6, normalise: bool = False) -> DataFrame:
    """The ``k`` most frequent non-NULL values: n and rank, ties by value (binary order)."""
    v = normalize_name(column) if normalise else F.col(column)
    counts = df.select(v.alias("value")).where(F.col("value").isNotNull()).groupBy("value").count()
    top = counts.orderBy(F.desc("count"), F.asc("value")).limit(k)
    # at most k rows: a single-partition window is fine here
    w = Window.orderBy(F.desc("n"), F.asc("value"))
    return top.select("value", F.col("count").alias("n")).withColumn("rank", F.row_number().over(w))


def _quantiles(df: DataFrame, value: str, probs: list[float], approx: bool, accuracy: int) -> dict:
    """Exact interpolated percentiles, or a bounded-memory sketch's when ``approx``."""
    if not approx:
        return quantile_values(df, value, probs)
    row = fitted_row(df.agg(F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("q")))
    return dict(zip(probs, row["q"] or [None] * len(probs)))


def amount_describe(raw: DataFrame, cols: PaymentColumns = CMS, approx: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of valid amounts.

    With ``approx`` the quartiles come from ``percentile_approx`` (relative rank
    error ``1 / accuracy``) instead of the exact distributed quantiles.
    """
    a = with_amount(raw, cols).where(F.col("amount").isNotNull())
    q = _quantiles(a, "amount", [0.25, 0.5, 0.75], approx, accuracy)
    x = F.col("amount").cast("double")
    return a.agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ).select("n", "mean", "std", "min", *[F.lit(q[p]).cast("double").alias(name) for p, name in
                                          ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))], "max")


def amount_skewness(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Bias-adjusted sample skewness of valid amounts; NULL below 3 values or when all are equal."""
    x = parse_amount(F.col(cols.amount).cast("string")).cast("double")
    a = raw.select(x.alias("x")).where(F.col("x").isNotNull())
    n = F.count(F.lit(1))
    size = n.cast("double")  # the product of two counts can leave the range of a long
    adj = F.skewness("x") * F.sqrt(size * (size - 1)) / (size - 2)
    return a.agg(n.alias("n"), F.when((n >= 3) & (F.max("x") > F.min("x")), adj).alias("skew"))


def activity_counts(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Rows per non-NULL id ('' is one id), duplicates included."""
    return raw.where(F.col(cols.id).isNotNull()).groupBy(cols.id).agg(F.count(F.lit(1)).alias("n"))


def activity_stats(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Payments per id: number of ids, median and max count, and the busiest id (smallest on a tie)."""
    per_id = activity_counts(raw, cols)
    med = quantile_values(per_id, "n", [0.5])[0.5]
    return per_id.agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.max("n").alias("max_payments"),
        F.min_by(cols.id, F.struct(-F.col("n"), F.col(cols.id))).alias("max_id"),
    ).select("n_ids", F.lit(med).cast("double").alias("median_payments"), "max_payments", "max_id")


def counted(values: DataFrame) -> DataFrame:
    """Distinct non-NULL values of column ``v`` with their number ``c``, stored.

    Bounds, percentiles and bins are all derived from it, so the payments are read once.
    """
    return cut_lineage(values.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("c")))


def _binned(values: DataFrame, lo: float | None, hi: float | None, bins: int) -> DataFrame:
    """Equal-width bins of ``counted`` values over [lo, hi]; the top edge goes to the last bin.

    A value on an inner edge goes to the upper bin; if ``lo == hi`` every value
    is in bin 1.  Empty bins are reported with ``n = 0``.
    """
    spark = values.sparkSession
    lo_c, hi_c = F.lit(lo).cast("double"), F.lit(hi).cast("double")
    width = (hi_c - lo_c) / bins
    raw_bin = F.floor((F.col("v") - lo_c) / (hi_c - lo_c) * bins).cast("int") + 1
    b = F.when(hi_c == lo_c, F.lit(1)).otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
    counts = values.select(b.alias("bin"), "c").groupBy("bin").agg(F.sum("c").alias("n"))
    scaffold = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = scaffold.select(
        "bin",
        (lo_c + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, hi_c).otherwise(lo_c + F.col("bin") * width).alias("upper"))
    # counts holds at most ``bins`` rows
    return edges.join(F.broadcast(counts), on="bin", how="left").select(
        "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def clipped_histogram(raw: DataFrame, target: str = "amount", q: float = 0.99, bins: int = 50,
                      cols: PaymentColumns = CMS, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Histogram after capping values at their ``q``-th percentile (capped values are kept).

    ``target`` is 'amount' (valid amounts) or 'activity' (rows per non-NULL id);
    ``approx`` takes the cap from ``percentile_approx`` instead of the exact quantile.
    """
    if target == "amount":
        values = raw.select(parse_amount(F.col(cols.amount).cast("string")).cast("double").alias("v"))
    elif target == "activity":
        values = activity_counts(raw, cols).select(F.col("n").cast("double").alias("v"))
    else:
        raise ValueError("target must be 'amount' or 'activity'")
    if approx:  # values may all differ, so they are not counted first
        values = values.where(F.col("v").isNotNull()).withColumn("c", F.lit(1))
        cap = _quantiles(values, "v", [float(q)], approx, accuracy)[float(q)]
    else:
        values = counted(values)
        cap = quantile_values(values, "v", [float(q)], "c")[float(q)]
    lo = fitted_row(values.agg(F.min("v").alias("lo")))["lo"]
    capped = values.select(F.least(F.col("v"), F.lit(cap).cast("double")).alias("v"), "c")
    return _binned(capped, lo, cap, bins).select(F.lit(target).alias("target"), "*")


def log_amount_histogram(raw: DataFrame, log: bool = True, bins: int = 50,
                         cols: PaymentColumns = CMS) -> DataFrame:
    """Equal-width histogram of valid amounts, or of log(1 + amount) for amounts above -1."""
    a = parse_amount(F.col(cols.amount).cast("string")).cast("double")
    if log:
        values = raw.select(F.when(a > -1, F.log1p(a)).alias("v"))
    else:
        values = raw.select(a.alias("v"))
    values = counted(values)
    stats = fitted_row(values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")))
    return _binned(values, stats["lo"], stats["hi"], bins).select(F.lit(log).alias("log"), "*")


def amount_density(raw: DataFrame, points: int = 200, cols: PaymentColumns = CMS) -> DataFrame:
    """Gaussian kernel density of log(1 + amount) on an evenly spaced grid.

    Bandwidth ``h = s * n ** (-1/5)`` with ``s`` the sample std; the grid runs
    from ``min - 3h`` to ``max + 3h``.  Values are first reduced to distinct
    values with counts; each contributes to the fixed grid, and the sums per
    grid point are aggregated map-side.
    """
    spark = raw.sparkSession
    a = parse_amount(F.col(cols.amount).cast("string")).cast("double")
    xs = raw.select(F.when(a > -1, F.log1p(a)).alias("x")).where(F.col("x").isNotNull())
    st = fitted_row(xs.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                           F.min("x").alias("lo"), F.max("x").alias("hi")))
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    if n < 2 or s is None or not s > 0:
        x = F.lit(lo).cast("double") if lo is not None else F.lit(None).cast("double")
        return grid.select("point", x.alias("x"), F.lit(None).cast("double").alias("density"))
    h = s * n ** -0.2
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (points - 1)
    grid = grid.select("point", (F.lit(start) + (F.col("point") - 1) * F.lit(step)).alias("x"))
    distinct = xs.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    # each distinct value contributes to every point of the fixed-size grid
    contrib = distinct.select("x", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k")).select(
        "k", (F.col("c") * F.exp(-0.5 * F.pow((F.lit(start) + F.col("k") * F.lit(step) - F.col("x")) / h, 2)))
        .alias("w"))
    sums = contrib.groupBy((F.col("k") + 1).alias("point")).agg(F.sum("w").alias("_s"))
    norm = 1.0 / (n * h * (2.0 * 3.141592653589793) ** 0.5)
    return grid.join(F.broadcast(sums), on="point", how="left").select(
        "point", "x", (F.coalesce(F.col("_s"), F.lit(0.0)) * F.lit(norm)).alias("density"))


def manufacturer_specialty_crosstab(raw: DataFrame, k: int = 8, cols: PaymentColumns = CMS) -> DataFrame:
    """Row counts for the top ``k`` normalised payers against the top ``k`` leaf specialties.

    Each top list is chosen independently over all rows; every pair of the
    two lists is reported, with 0 where no row has both values.
    """
    df = raw.select(normalize_name(cols.payer).alias("manufacturer"),
                    hierarchy_leaf(cols.specialty_raw).alias("specialty_leaf"))
    top_m = top_values(df, "manufacturer", k).select(F.col("value").alias("manufacturer"))
    leaves = df.where(F.col("specialty_leaf") != "")
    top_l = top_values(leaves, "specialty_leaf", k).select(F.col("value").alias("specialty_leaf"))
    # both lists hold at most k rows, so broadcasting them is bounded
    pairs_n = (df.join(F.broadcast(top_m), "manufacturer", "left_semi")
               .join(F.broadcast(top_l), "specialty_leaf", "left_semi")
               .groupBy("manufacturer", "specialty_leaf").agg(F.count(F.lit(1)).alias("n")))
    leaf_list = [r["specialty_leaf"] for r in top_l.collect()]  # at most k names
    grid = top_m.select("manufacturer", F.explode(F.array(*[F.lit(v) for v in leaf_list])
                                                  .cast("array<string>")).alias("specialty_leaf"))
    return grid.join(pairs_n, ["manufacturer", "specialty_leaf"], "left").select(
        "manufacturer", "specialty_leaf", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def nature_mix(raw: DataFrame, k: int = 8, cols: PaymentColumns = CMS) -> DataFrame:
    """Per nature over rows with a nature and a valid amount: n, total, mean and shares; top ``k`` by total."""
    a = with_amount(raw, cols).where(F.col(cols.nature).isNotNull() & F.col("amount").isNotNull())
    per = a.groupBy(F.col(cols.nature).alias("nature")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("_total"))
    # shares of all such rows, taken before the top-k cut (one row per nature)
    everything = Window.partitionBy(F.lit(0))
    all_n, all_v = F.sum("n").over(everything), F.sum("_total").over(everything)
    out = per.select(
        "nature", "n", F.col("_total").cast(TOTAL_TYPE).alias("total"),
        (F.col("_total").cast("double") / F.col("n")).alias("mean"),
        F.bround(100.0 * F.col("n") / all_n, 1).alias("pct_volume"),
        F.bround(100.0 * F.try_divide(F.col("_total").cast("double"), all_v.cast("double")), 1).alias("pct_value"),
    )
    return out.orderBy(F.desc("total"), F.asc("nature")).limit(k)


def monthly_activity(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Payments and value per (program year, calendar month of the payment date)."""
    df = raw.select(parse_year(F.col(cols.year).cast("string")).alias("program_year"),
                    F.month(parse_date(cols.date)).alias("month"),
                    parse_amount(F.col(cols.amount).cast("string")).alias("amount"))
    return (df.where(F.col("program_year").isNotNull() & F.col("month").isNotNull())
            .groupBy("program_year", "month")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("total")))


def peak_month(monthly: DataFrame) -> DataFrame:
    """The (program year, month) with the most payments; the earliest wins a tie."""
    return monthly.orderBy(F.desc("n"), "program_year", "month").limit(1).select("program_year", "month", "n")


def annual_summary(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Per program year: rows, total value, distinct ids and value per id (rounded half-even)."""
    df = raw.select(parse_year(F.col(cols.year).cast("string")).alias("program_year"),
                    parse_amount(F.col(cols.amount).cast("string")).alias("amount"), cols.id)
    per = df.where(F.col("program_year").isNotNull()).groupBy("program_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("total"),
        F.count_distinct(cols.id).alias("n_hcps"),
    )
    return per.select("program_year", "n", "total", "n_hcps",
                      F.bround(F.try_divide(F.col("total").cast("double"), F.col("n_hcps").cast("double")), 0)
                      .alias("spend_per_hcp"))


def year_over_year_growth(annual: DataFrame) -> DataFrame:
    """Percent change of spend and of professionals from the nearest earlier year present."""
    # one row per year: a global window over the small yearly table
    w = Window.orderBy("program_year")
    prev_t, prev_h = F.lag("total").over(w), F.lag("n_hcps").over(w)
    df = annual.select("program_year", "total", "n_hcps", prev_t.alias("_pt"), prev_h.alias("_ph"),
                       F.row_number().over(w).alias("_i"))
    return df.where(F.col("_i") > 1).select(
        "program_year",
        F.when(F.col("_pt") != 0, 100.0 * (F.col("total").cast("double") / F.col("_pt").cast("double") - 1.0))
        .alias("spend_change_pct"),
        F.when(F.col("_ph") != 0, 100.0 * (F.col("n_hcps") / F.col("_ph") - 1.0)).alias("hcp_change_pct"),
    )


def approx_amount_quantiles(raw: DataFrame, probs=(0.01, 0.25, 0.5, 0.75, 0.99), rel_error: float = 0.001,
                            cols: PaymentColumns = CMS) -> DataFrame:
    """Approximate percentiles of valid amounts with a bounded-memory sketch (rank error ``rel_error``)."""
    x = parse_amount(F.col(cols.amount).cast("string")).cast("double")
    probs = [float(p) for p in probs]
    acc = int(round(1.0 / rel_error))
    q = raw.select(x.alias("x")).where(F.col("x").isNotNull()).agg(
        F.percentile_approx("x", probs, acc).alias("v"))
    return q.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "value")


def approx_distinct_hcps(payments: DataFrame, rsd: float = 0.02, cols: PaymentColumns = CMS) -> DataFrame:
    """Approximate distinct ids per (program year, nature) with HyperLogLog++ (relative std ``rsd``)."""
    return (payments.where(F.col(cols.year).isNotNull() & F.col(cols.nature).isNotNull())
            .groupBy(F.col(cols.year).alias("program_year"), F.col(cols.nature).alias("nature"))
            .agg(F.approx_count_distinct(cols.id, rsd).alias("approx_hcps")))
