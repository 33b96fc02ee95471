"""Reports that run the operators with their production settings on the tables in a corpus folder.

Each report returns counts and digests rather than full texts, so that two runs are cheap to compare.
"""

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tillmark.llm import ragged
from tillmark.llm.batches import computed
from tillmark.llm.byte_bpe import ByteBpe
from tillmark.llm.decontamination import find_leaks
from tillmark.llm.language_id import fit_language_centroids, identify_language
from tillmark.llm.language_model import score_documents, train_language_model
from tillmark.llm.near_duplicates import find_near_duplicate_groups
from tillmark.llm.personal_data import PII_KINDS, find_personal_data
from tillmark.llm.repeated_passages import remove_repeated_passages
from tillmark.llm.texts import text_of
from tillmark.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules

CRAWL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership in a deterministic split by the CRC-32 of `doc_id`. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document with a language model trained on 6/7 of the corpus, and with a unigram baseline."""
    docs = read_table(spark, corpus, "documents").select(
        "doc_id", "text", is_in_fold(2, 7).alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    scored = score_documents(docs, model, keep=["doc_id", "held_out"])
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's PII: counts by kind and a digest of unobfuscated spans, plus a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    plain_spans = F.filter("pii_spans", lambda span: ~span.disguised)
    return find_personal_data(read_table(spark, corpus, "documents")).select(
        "doc_id",
        *(count_spans(plain_spans, kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document that copies a benchmark item, with the item and alignment. Clean documents are omitted."""
    return find_leaks(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )


def repeated_passage_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Summarize each document after removing all repeated passages of at least 400 bytes."""
    n_bytes = octet_length(text_of("text")).cast("long")
    return remove_repeated_passages(read_table(spark, corpus, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page by the crawl rule matching its raw URL, falling back to its canonical URL."""
    classified = apply_url_rules(
        read_table(spark, corpus, "pages"), CRAWL_RULES, as_written=True
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "fallback_rule"
    )


def language_predictions(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model fit on 4/5 of the corpus, flagging those far from all centroids."""
    docs = read_table(spark, corpus, "documents").withColumn(
        "held_out", is_in_fold(0, 5)
    )
    predictions = identify_language(
        docs, fit_language_centroids(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_round_trips(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's token count, the digest of its token ids, and the digest of the decoded text."""
    bpe = ByteBpe.from_file()
    return (
        read_table(spark, corpus, "documents")
        .select("doc_id", bpe.encode("text").alias("ids"))
        .select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            computed(_hash_token_ids, "string", col("ids")).alias("ids_sha256"),
            sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
        )
    )


def _hash_token_ids(lists: pa.Array) -> list[str]:
    ids, offsets = ragged.from_lists(lists)
    packed = ids.astype("<u4")
    return [
        sha256(packed[start:end]).hexdigest()
        for start, end in pairwise(offsets.tolist())
    ]


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near duplicates (five-word shingles, Jaccard 0.75) and flag each group's representative document."""
    return find_near_duplicate_groups(read_table(spark, corpus, "documents"))
