"""Helpers for the document schema the operators expect: an integer ``doc_id`` and a ``text``, both nullable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def row_key(docs: DataFrame) -> Column:
    """Build a compact key for joining results back to their rows, even when ids are null or duplicated."""
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def join_by_row_key(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join documents to ``other`` on its ``row_key`` column, regardless of any additional columns."""
    return docs.join(other, row_key(docs) == other["row_key"], how)
