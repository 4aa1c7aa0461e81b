"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination, redaction and tokenization.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages except the last preserve
the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.decontamination import drop_contaminated
from flagfall.llm.language import LanguageModel, filter_by_language_confidence
from flagfall.llm.near_duplicates import drop_near_duplicates
from flagfall.llm.queries import encode_with_digests, read_table, source_ownership
from flagfall.llm.secret_scan import redact_secrets
from flagfall.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents that match no known language."""
    return filter_by_language_confidence(docs, LanguageModel.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except for example values that appear in many sources."""
    return redact_secrets(docs, source_ownership()).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as little-endian uint32 token ``ids``, then decode them to compute a round-trip audit digest."""
    return encode_with_digests(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to working storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
