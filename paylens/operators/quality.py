"""Data-quality audits of raw and cleaned payments.

Each audit is a single aggregate (or two chained ones) over the table, so it
scans the data once and shuffles only partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions import normalize_name, parse_date
from paylens.operators.ordered import fitted_row
from paylens.schema import CMS, TOTAL_TYPE, PaymentColumns


def quality_audit(payments: DataFrame, top: int = 3, cols: PaymentColumns = CMS) -> DataFrame:
    """Per non-NULL program year: rows, distinct ids, missing amounts, total and top natures.

    ``top_natures`` is an array of (nature, n) for the ``top`` most frequent
    non-NULL natures of the year, by count descending then nature.
    """
    rows = payments.where(F.col(cols.year).isNotNull())
    base = rows.groupBy(cols.year).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(cols.id).alias("n_hcps"),
        F.count_if(F.col(cols.amount).isNull()).alias("missing_amount"),
        F.coalesce(F.sum(cols.amount), F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
    )
    per_nature = rows.where(F.col(cols.nature).isNotNull()).groupBy(cols.year, cols.nature).count()
    w = Window.partitionBy(cols.year).orderBy(F.desc("count"), F.asc(cols.nature))
    top_n = (per_nature.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
             .groupBy(cols.year)
             .agg(F.sort_array(F.collect_list(F.struct(
                 F.col("_r"), F.col(cols.nature).alias("nature"), F.col("count").alias("n")))).alias("_t")))
    out = base.join(top_n, on=cols.year, how="left")
    natures = F.coalesce(
        F.transform("_t", lambda s: F.struct(s["nature"].alias("nature"), s["n"].alias("n"))),
        F.array().cast("array<struct<nature:string,n:bigint>>"))
    return out.select(F.col(cols.year).alias("program_year"), "n_rows", "n_hcps", "missing_amount",
                      "total_amount", natures.alias("top_natures"))


def missing_profile(raw: DataFrame) -> DataFrame:
    """Per column: NULL count, blank count ('' or 'nan', exact) and combined % missing, worst first."""
    aggs = []
    for c in raw.columns:
        s = F.col(c).cast("string")
        aggs += [F.count_if(s.isNull()).alias(f"{c}__null"), F.count_if(s.isin("", "nan")).alias(f"{c}__blank")]
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"),
                 F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__blank").alias("n_blank"))
        for i, c in enumerate(raw.columns)])).alias("_m")).select("_rows", "_m.*")
    pct = F.when(F.col("_rows") > 0,
                 F.bround(100.0 * (F.col("n_null") + F.col("n_blank")) / F.col("_rows"), 1)).otherwise(0.0)
    return (long.select("column_name", "n_null", "n_blank", pct.alias("pct_missing"), "pos")
            .orderBy(F.desc("pct_missing"), "pos").drop("pos"))


def missing_by_group(raw: DataFrame, group: str = CMS.recipient_type, target: str = CMS.id) -> DataFrame:
    """Per value of ``group`` (NULL its own group): rows, and rows where ``target`` is NULL, '' or present."""
    t = F.col(target)
    return raw.groupBy(F.col(group).cast("string").alias("group_value")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t.isNull()).alias("n_null"),
        F.count_if(t == "").alias("n_blank"),
        F.count_if(t.isNotNull() & (t != "")).alias("n_present"),
    )


def duplicate_summary(raw: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULLs equal), surplus copies and their percentage."""
    groups = raw.groupBy(*raw.columns).count()
    return groups.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).select(
        "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("surplus"),
        F.when(F.col("n_rows") > 0, 100.0 * (F.col("n_rows") - F.col("n_distinct")) / F.col("n_rows"))
        .otherwise(0.0).alias("pct_surplus"),
    )


def duplicate_rows(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Every member of a group of rows equal on ``cols`` (default all, NULLs equal), with the group size.

    Groups are counted with partial aggregation, so a group of copies holding
    a large share of the table costs no more than any other.  When the group
    covers every column its members are identical, so they are regenerated
    from the count; otherwise the rows are joined back on the grouping columns.
    """
    cols = cols or raw.columns
    counts = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)
    if set(cols) == set(raw.columns):
        return counts.select(*raw.columns, "n_copies", F.explode(F.sequence(F.lit(1), F.col("n_copies"))).alias("_k")) \
            .drop("_k")
    joined = raw.join(counts, on=[raw[c].eqNullSafe(counts[c]) for c in cols], how="inner")
    return joined.select(*[raw[c] for c in raw.columns], "n_copies")


def spelling_variants(raw: DataFrame, column: str = CMS.payer) -> DataFrame:
    """Normalised names with at least two distinct raw spellings: spellings and rows."""
    per_raw = (raw.where(F.col(column).isNotNull())
               .groupBy(column).agg(F.count(F.lit(1)).alias("_n")))
    return (per_raw.groupBy(normalize_name(column).alias("normalised_name"))
            .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("_n").cast("long").alias("n_rows"))
            .where(F.col("n_spellings") >= 2))


def label_consistency(raw: DataFrame, column: str = CMS.nature) -> DataFrame:
    """Distinct non-NULL values before and after normalising case and outer spaces."""
    distinct_raw = raw.where(F.col(column).isNotNull()).select(column).distinct()
    return distinct_raw.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_distinct(normalize_name(column)).alias("n_normalised"),
    ).select(F.lit(column).alias("column_name"), "n_raw", "n_normalised",
             (F.col("n_raw") == F.col("n_normalised")).alias("consistent"))


def multi_specialty_hcps(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Ids recorded with at least two distinct specialty strings (full text, '' a value)."""
    pairs = (raw.where(F.col(cols.id).isNotNull() & F.col(cols.specialty_raw).isNotNull())
             .select(cols.id, cols.specialty_raw).distinct())
    return (pairs.groupBy(cols.id).agg(F.count(F.lit(1)).alias("n_specialties"))
            .where(F.col("n_specialties") >= 2))


def grain_summary(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Rows per recipient type, with table totals: rows, distinct ids and rows without an id."""
    n_ids = fitted_row(raw.where(F.col(cols.id).isNotNull()).agg(F.count_distinct(cols.id).alias("n")))["n"]
    per_type = raw.groupBy(F.col(cols.recipient_type).alias("recipient_type")).agg(
        F.count(F.lit(1)).alias("type_rows"),
        F.count_if(F.col(cols.id).isNull()).alias("_null_ids"),
    )
    # one row per recipient type (a short code list): totals over the aggregate
    everything = Window.partitionBy(F.lit(0))
    return per_type.select(
        "recipient_type", "type_rows",
        F.sum("type_rows").over(everything).cast("long").alias("n_rows"),
        F.lit(n_ids).cast("long").alias("n_ids"),
        F.sum("_null_ids").over(everything).cast("long").alias("null_id_rows"),
    )


def date_coverage(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Rows whose payment date is not a usable calendar day, out of all rows."""
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(parse_date(cols.date).isNull()).alias("n_unusable"),
    ).select("n_rows", "n_unusable",
             F.when(F.col("n_rows") > 0, 100.0 * F.col("n_unusable") / F.col("n_rows")).alias("pct_unusable"))


def table_shape(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, type name, and the table's row and column counts."""
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        T.StructType([T.StructField("column_name", T.StringType()),
                      T.StructField("position", T.IntegerType()),
                      T.StructField("data_type", T.StringType())]))
    n_rows = fitted_row(df.agg(F.count(F.lit(1)).alias("n")))["n"]
    return meta.select("column_name", "position", "data_type", F.lit(n_rows).cast("long").alias("n_rows"),
                       F.lit(len(df.columns)).cast("int").alias("n_columns"))


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order (all columns by default), for a quick look."""
    return df.orderBy(*(order or df.columns)).limit(n)
