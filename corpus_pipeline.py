"""Raw documents to encoded training data, in five stages.

Toxic texts and texts without a recognisable language go, one document of each
group of near duplicates stays, sources and languages are sampled towards their
target shares, and what is left is encoded.  Each stage reads the Parquet table
that the stage before it wrote, so a failed run can be looked into and repeated
from there.

Stages take ``(spark, docs, base_dir)``.  All but the last return the columns of
``docs``, unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import bpe, jaccard, language, mixing, texts, toxicity
from paylens.session import materialize

LEAST_LANGUAGE_FIT = 1.0  # nats a word; texts of learned languages have about 3 to 6, others mostly less than 1


def _apart(docs: DataFrame) -> DataFrame:
    """Text beside all other columns in one struct, so that added columns cannot clash with them."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_rest"))


def _together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col(f"_rest.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that the classifier, trained on the labels, scores below its threshold."""
    model = toxicity.fit(docs, toxicity.labels(spark, base_dir), ~toxicity.held_out())
    return _together(toxicity.score(_apart(docs), model, out="_toxicity").where("_toxicity < 0.5"), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose words fit known languages, be it one or several."""
    found = language.identify(_apart(docs), language.fit(docs.where(~language.held_out())), keep_fit=True)
    return _together(found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("fit") >= LEAST_LANGUAGE_FIT)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word n-grams.

    Rows are told apart by a number of their own, so ids may be missing or used more than once.
    """
    rows = materialize(_apart(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = jaccard.link(rows.select("_row", "text"), key="_row", size=5, percent=80)
    # rows with an id come before those without
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    first = rows.select("_row", F.col("_rest.doc_id").alias("doc_id")).join(groups, "_row") \
        .groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first._row").alias("_row"))
    return _together(rows.join(first, "_row", "left_semi"), docs)


def sample_mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents so that source, language and topic shares meet their targets."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, and a digest of the text they decode to."""
    both = bpe.round_trip(docs.select("doc_id", "text"), bpe.read_vocabulary(bpe.vocabulary_path()))
    return both.select("doc_id", F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"), "ids",
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", sample_mixture),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``base_dir``."""
    docs = texts.documents(spark, base_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
