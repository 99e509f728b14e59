"""Cleaning of raw payments, in the two orders the workflow uses, and its report.

``clean_payments`` is the default: it keeps the payment date, filters ids,
types the amount and the year, derives the top-level specialty, normalises
payer names and only then drops exact duplicates, so that rows which differ
only by payer spelling collapse.  ``clean_payments_script_order`` is the
scripted refresh: it drops the date and exact duplicates first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import (
    hierarchy_root,
    normalize_name,
    parse_amount,
    parse_year,
)
from paylens.schema import CMS, PaymentColumns


def has_id(cols: PaymentColumns = CMS):
    """Rows that name a professional: a non-NULL, non-empty id ('' is dropped, ' ' kept)."""
    return F.col(cols.id).isNotNull() & (F.length(cols.id) > 0)


def typed_payments(df: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Type the amount and the year, add the derived ``specialty`` and normalise payer names."""
    return df.withColumns({
        cols.amount: parse_amount(cols.amount),
        cols.year: parse_year(cols.year),
        cols.specialty: hierarchy_root(cols.specialty_raw),
        cols.payer: normalize_name(cols.payer),
    })


MARKS = 1 << 26  # bits that tell apart the rows which may have copies


def marked_copies(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """``raw`` with ``_copied``: false only where no other row can be equal after cleaning.

    Rows are compared by a hash of what cleaning leaves as it is, the amount and
    the year.  Hashes found twice set bits in a table of bounded size, which goes
    to every task; where two hashes share a bit, a row is marked for nothing.
    """
    typed = {cols.amount: parse_amount(cols.amount), cols.year: parse_year(cols.year)}
    same = F.xxhash64(*[typed.get(c, F.col(c)) for c in raw.columns if c not in (cols.payer, cols.specialty)])
    mark = F.pmod("_hash", F.lit(MARKS))
    place, bit = F.floor(mark / 64), F.pmod(mark, F.lit(64)).cast("int")
    twice = raw.select(same.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    marks = twice.groupBy(place.alias("_place")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    return raw.withColumn("_hash", same).withColumn("_place", place).join(F.broadcast(marks), "_place", "left") \
        .select(*raw.columns, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)).alias("_copied"))


def clean_payments(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Cleaned payments, default order: id filter, typing, specialty, names, then dedupe.

    Copies are rare, so only rows that may have one are shuffled and compared.
    That hashes every column, so a professional who holds a large share of all
    rows is still spread over many tasks.
    """
    marked = marked_copies(raw.where(has_id(cols)), cols)
    single, copied = (typed_payments(marked.where(side).drop("_copied"), cols) for side in (~F.col("_copied"), F.col("_copied")))
    return single.unionByName(copied.dropDuplicates())


def clean_payments_script_order(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Cleaned payments, scripted order: keep eight columns (no date), dedupe, type, filter ids."""
    present = set(raw.columns)
    keep = [c for c in cols.script_columns() if c in present]
    deduped = raw.select(*keep).dropDuplicates()
    return typed_payments(deduped, cols).where(has_id(cols))


def cleaning_report(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """One row counting what ``clean_payments`` does to ``raw``.

    ``ids_dropped`` rows fail the id filter; among the rows that pass,
    ``specialties_changed`` have a derived specialty different from the raw
    text (NULL turned into 'Unknown' does not count) and ``names_changed`` have
    a normalised payer name different from the raw one; ``duplicates_removed``
    is what deduplication removes and ``rows_out`` what remains.

    One shuffle: rows are grouped by their cleaned value plus the id-filter
    flag, then a single-row aggregate adds the groups up.
    """
    kept = has_id(cols)
    spec_changed = F.coalesce(F.col(cols.specialty_raw), F.lit("Unknown")) != hierarchy_root(cols.specialty_raw)
    name_changed = F.coalesce(F.col(cols.payer), F.lit("")) != F.coalesce(normalize_name(cols.payer), F.lit(""))
    flagged = raw.select(
        *[F.col(c) for c in raw.columns],
        kept.alias("_kept"),
        spec_changed.cast("long").alias("_spec"),
        name_changed.cast("long").alias("_name"),
    )
    typed = typed_payments(flagged, cols)
    keys = [c for c in typed.columns if c not in ("_spec", "_name")]
    groups = typed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_spec").alias("_spec"),
        F.sum("_name").alias("_name"),
    )
    k = F.col("_kept")
    return groups.agg(
        F.coalesce(F.sum(F.when(~k, F.col("_n"))), F.lit(0)).cast("long").alias("ids_dropped"),
        F.coalesce(F.sum(F.when(k, F.col("_spec"))), F.lit(0)).cast("long").alias("specialties_changed"),
        F.coalesce(F.sum(F.when(k, F.col("_name"))), F.lit(0)).cast("long").alias("names_changed"),
        (F.coalesce(F.sum(F.when(k, F.col("_n"))), F.lit(0)) - F.count_if(k)).cast("long").alias("duplicates_removed"),
        F.count_if(k).cast("long").alias("rows_out"),
    )
