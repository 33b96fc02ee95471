"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory. Every stage except the
last returns the columns of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from tillmark.llm.batches import with_struct_fields
from tillmark.llm.byte_bpe import ByteBpe
from tillmark.llm.decontamination import drop_contaminated
from tillmark.llm.language_id import fit_language_centroids, identify_language
from tillmark.llm.near_duplicates import drop_near_duplicates
from tillmark.llm.personal_data import redact_personal_data
from tillmark.llm.reports import read_table
from tillmark.llm.texts import text_of
from tillmark.operators.lineage import spill


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is far from every labelled language's centroids."""
    nested_df = docs.select(struct("*").alias("document"), "text")
    return (
        identify_language(nested_df, fit_language_centroids(docs))
        .filter("NOT rejected")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of an item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`. No documents are dropped."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they decode back to the original text."""
    return with_struct_fields(docs, ByteBpe.from_file().round_trip("text")).select(
        "doc_id",
        "lang",
        "source",
        col("ids").alias("token_ids"),
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_of("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("pii_redaction", redact),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared directory as Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs
