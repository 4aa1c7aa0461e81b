"""Test documents and corpus helpers. All text is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.session import create_local_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

SYLLABLES = {
    "aa": "th an ing ed er wh ou st".split(),
    "bb": "sch ei ün keit ge tz pf ö".split(),
    "cc": "é eau ç oi que è ment ai".split(),
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """
    bucket bytes candidates carried count ids kept key_0 kind label lines node number owner part place row row_key score
    secrets seed size spans start stratum text_hash words
""".split()


def generate_text(seed: object, num_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (pos % 9 == 8) for pos, word in enumerate(words))


def replace_words(text: str, positions: Iterable[int], marker: object = "x") -> str:
    words = text.split(" ")
    for pos in positions:
        words[pos] = f"z{marker}z{pos}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "12 345 !?",
    "Ünï códe İß 語彙 😀😀 é \x00 \x1c\x85 end ",
    "it's  <|endoftext|> they'll\n\n  go ",
    "x" * 5000,
    "la " * 3000,
    generate_text("long", 90_000),
    generate_text("twin"),
    generate_text("twin"),
]

# The texts above, plus a duplicate row, an ID shared by two texts, null IDs and the min and max bigint IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, generate_text("again")),
    (50, generate_text("again")),
    (51, generate_text("first")),
    (51, generate_text("second")),
    (None, generate_text("nameless")),
    (None, None),
    (-(2**63), generate_text("least")),
    (2**63 - 1, generate_text("greatest")),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text[, lang, source]) rows. Omitted fields are null."""
    return create_local_df(
        spark, [(*row, None, None, None)[:5] for row in rows], DOCUMENT_SCHEMA
    ).repartition(3)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def make_edge_case_docs(
    spark: SparkSession, extra_rows: Iterable[Sequence] = ()
) -> DataFrame:
    return with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, *extra_rows]))


def write_corpus(corpus_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def stored_rows(corpus_dir: str, table: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            os.path.join(corpus_dir, f"{table}.parquet")
        ).to_pylist()
    ]
