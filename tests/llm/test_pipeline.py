"""End-to-end pipeline tests, plus an empty-corpus check for every query. The credential is fictitious."""

import inspect

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flagfall import workspace
from flagfall.llm import queries
from flagfall.llm.tokenizer import TOKEN_ID_DTYPE
from flagfall.session import create_local_df
from tests.compare import collect_tuples
from tests.llm.corpus import (
    make_edge_case_docs,
    documents,
    generate_text,
    replace_words,
    write_corpus,
)

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}
QUERIES = [
    member
    for member in vars(queries).values()
    if inspect.isfunction(member)
    and list(inspect.signature(member).parameters) == ["spark", "corpus"]
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("empty"),
        documents=documents(spark, []),
        benchmark=create_local_df(spark, [], ITEM_SCHEMA),
        pages=create_local_df(
            spark, [], {"page_id": "bigint", "url": "string", "html": "string"}
        ),
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_redaction_does_not_leak_secrets_to_intermediate_storage(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(workspace, "application_folder", lambda _: str(tmp_path))
    redacted_df = corpus_pipeline.hide_secrets(
        spark, documents(spark, [(1, "my token=m4d3up7Qx")]), str(tmp_path)
    )
    assert collect_tuples(redacted_df.select("text")) == [("my [ASSIGN]",)]
    parquet_contents = str(
        [pq.read_table(file).to_pylist() for file in tmp_path.rglob("*.parquet")]
    )
    assert "[ASSIGN]" in parquet_contents and "m4d3up7Qx" not in parquet_contents


def test_applies_every_stage_and_leaves_clean_documents_unchanged(spark, tmp_path):
    item = generate_text("item", 20)
    clean_texts = {
        100 + n: generate_text(n, lang="aa" if n % 2 else "bb") for n in range(20)
    }
    dirty_rows = [
        (200, "это другой язык"),
        (201, replace_words(clean_texts[101], [0])),
        (202, f"{generate_text('leak')} {replace_words(item, [9])}"),
        (203, f"{generate_text('careless')} token=m4d3up7Qx"),
    ]
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else "bb", "web")
        for doc_id, text in clean_texts.items()
    ] + dirty_rows
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_edge_case_docs(spark, rows),
        benchmark=create_local_df(spark, [(1, item)], ITEM_SCHEMA),
    )

    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    result = collect_tuples(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "ids")
    )
    decoded = [
        (doc_id, tokenizer.decode(np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()))
        for doc_id, ids in result
    ]
    expected = clean_texts | {203: f"{generate_text('careless')} [ASSIGN]"}
    assert sorted(row for row in decoded if row[0] in range(100, 300)) == sorted(
        expected.items()
    )
    assert sorted(
        doc_id for doc_id, _ in decoded if doc_id in (0, 1, 2, 10, 11, 50, 51)
    ) == [10, 50, 51, 51]
