"""How far two sets of profiles differ, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.ordered import fitted_row, running_totals
from paylens.schema import NUMERIC_FEATURES


def profile_drift(fitted: DataFrame, latest: DataFrame, features=NUMERIC_FEATURES, level: str = "specialty") -> DataFrame:
    """Distance between the distributions of each feature in ``fitted`` and in ``latest``, from 0 (equal) to 1.

    For numbers it is the Kolmogorov-Smirnov distance (the largest gap between
    the two cumulative shares, values rounded to 6 decimals, NULLs left out);
    for ``level``, a text column, the total variation distance.  It is NULL if
    either side has no values.  The two means are those of the values as given.

    Values are counted first, so that the running shares are taken over distinct
    values, in ranges that spread over tasks however many profiles share one.
    """
    spark = fitted.sparkSession
    columns = [*features, level]
    both = fitted.select(*columns, F.lit(False).alias("_new")).unionByName(latest.select(*columns, F.lit(True).alias("_new")))
    sides = {"fit": ~F.col("_new"), "new": F.col("_new")}
    known = fitted_row(both.agg(
        *[F.count(F.when(side, F.col(c))).alias(f"n_{name}_{c}") for c in columns for name, side in sides.items()],
        *[F.avg(F.when(side, F.col(c).cast("double"))).alias(f"mean_{name}_{c}") for c in features for name, side in sides.items()]))
    summary = spark.createDataFrame(
        [(c, *[known[f"mean_{name}_{c}"] if c in features else None for name in sides], *[known[f"n_{name}_{c}"] for name in sides]) for c in columns],
        "feature string, mean_fit double, mean_new double, _all_fit long, _all_new long")

    def gap(fit: str, new: str):
        return F.abs(F.try_divide(F.col(fit).cast("double"), F.col("_all_fit").cast("double"))
                     - F.try_divide(F.col(new).cast("double"), F.col("_all_new").cast("double")))

    n_sides = [F.count_if(side).alias(name) for name, side in sides.items()]
    values = both.select("_new", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("value")) for c in features])).alias("_v")) \
        .select("_new", "_v.*").where("value is not null").groupBy("feature", "value").agg(*n_sides)
    levels = both.where(F.col(level).isNotNull()).groupBy(F.lit(level).alias("feature"), level).agg(*n_sides)
    # one row per feature: small enough to send to every task
    few = F.broadcast(summary)
    numeric = running_totals(values, [F.col("value")], ["fit", "new"], by=["feature"]).join(few, "feature") \
        .groupBy("feature").agg(F.max(gap("cum_fit", "cum_new")).alias("drift"))
    text = levels.join(few, "feature").groupBy("feature").agg((F.sum(gap("fit", "new")) / 2).alias("drift"))
    return summary.join(numeric.unionByName(text), "feature", "left").select("feature", "mean_fit", "mean_new", "drift")
