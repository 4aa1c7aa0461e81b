"""Queries that run each operator over a full corpus directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text) as ``<name>.parquet``. Each query returns one compact row per document or page, with
digests in place of text and token ids. Output files go to working storage. Tokenizers are read from ``TOKENIZER_DIR``.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm import bpe, pii, quality, secret_scan, spans
from flagfall.llm.decontamination import flag_contaminated
from flagfall.llm.documents import text_or_empty
from flagfall.llm.language import LanguageModel, identify_languages
from flagfall.llm.near_duplicates import group_near_duplicates
from flagfall.llm.page_archive import archive_pages, list_archived_pages
from flagfall.llm.sharding import assign_shards, write_shards
from flagfall.llm.token_files import read_token_files, write_token_files
from flagfall.llm.tokenizer import TOKEN_ID_DTYPE, SharedTokenizer
from flagfall.workspace import materialize, new_scratch_folder

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
END_OF_DOCUMENT_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(corpus).rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_ownership() -> secret_scan.Ownership:
    """Treat each source as an owner and each document as a repository, since the table has no repository column."""
    return secret_scan.Ownership(owner=F.col("source"), repository=F.col("doc_id"))


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, token count, and digests of the ids and the decoded text."""
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path(BYTE_TOKENIZER))
    return bpe.encode_documents(docs, tokenizer, round_trip=True).select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_chunks",
        "ids",
    )


def warc_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and list the archived pages."""
    path = new_scratch_folder(spark, "warc")
    archive_pages(read_table(spark, corpus, "pages"), path)
    return list_archived_pages(spark, path)


def quality_ledger(spark: SparkSession, corpus: str) -> DataFrame:
    """Materialize the rule ledger and evaluate each document against the base and current policies."""
    ledger = materialize(quality.build_ledger(read_table(spark, corpus, "documents")))
    base_failed = ~quality.BASE_POLICY.keeps(F.col("failure_bits"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_policy(ledger).select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def language_id(spark: SparkSession, corpus: str) -> DataFrame:
    """Fit a model with a quarter of the documents held out, then predict the language of every document."""
    docs = read_table(spark, corpus, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, verbatim or with a few words replaced."""
    return flag_contaminated(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )


def balanced_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Write documents to size-balanced shards, keeping duplicate texts adjacent, and list the written records."""
    size = F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES
    sharded = assign_shards(
        read_table(spark, corpus, "documents"),
        SHARDS,
        size,
        [F.xxhash64("text"), F.col("doc_id")],
    )
    return write_shards(sharded, new_scratch_folder(spark, "shards")).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the secret spans in each document and count those classified as live or as examples."""
    secrets_df = secret_scan.find_secrets(
        read_table(spark, corpus, "documents"), source_ownership()
    )

    def count_secrets(verdict: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["verdict"] == verdict)
        return F.size(matches).cast("bigint").alias(f"n_{verdict}")

    summary = _span_summary("secrets", secret_scan.BASE_KINDS)
    return secrets_df.select(
        "doc_id",
        *summary,
        count_secrets(secret_scan.LIVE),
        count_secrets(secret_scan.EXAMPLE),
    )


def token_file_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Write the corpus as range-coded token files and read back each document's offset, token count and checksum."""
    path = new_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, corpus, "documents"),
        path,
        tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the PII spans in each document."""
    pii_df = pii.find_pii(read_table(spark, corpus, "documents"))
    return pii_df.select("doc_id", *_span_summary("spans", pii.BASE_KINDS))


def bpe_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the ids and the decoded text."""
    return encode_with_digests(read_table(spark, corpus, "documents")).drop("ids")


def near_duplicate_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Group exact and near-duplicate documents, and mark the one to keep in each group."""
    return group_near_duplicates(read_table(spark, corpus, "documents"))


def _span_summary(column: str, base_kinds: Sequence[str]) -> list[Column]:
    counts = (
        F.size(spans.filter_by_kind(column, [kind])).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(spans.listed(spans.filter_by_kind(column, base_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), spans.listed(column).alias("spans")]
