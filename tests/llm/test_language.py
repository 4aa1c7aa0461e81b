"""Tests for language identification: PPM code lengths against a byte-by-byte reference, and held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm import queries
from flagfall.llm.arrays import RaggedArray
from flagfall.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_confidence,
)
from flagfall.llm.ppm import ContextTree, extract_ngrams
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_edge_case_docs,
    documents,
    generate_text,
    stored_rows,
    write_corpus,
)

LABELLED_ROWS = [
    (1000 + 3 * n + k, generate_text(n, lang=lang), lang)
    for n in range(40)
    for k, lang in enumerate(SYLLABLES)
]


def contexts_and_bytes(text: str, order: int):
    padded = b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        yield [padded[pos - length : pos] for length in range(order, -1, -1)], padded[
            pos
        ]


def reference_bits(training: list[str], text: str, order: int) -> float:
    tables = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training
        for pair in contexts_and_bytes(training_text, order)
    ):
        for context in contexts:
            tables[context][byte] += 1
            if tables[context][byte] > 1:
                break
    bits = 0.0
    for contexts, byte in contexts_and_bytes(text, order):
        excluded = set()
        for table in filter(None, map(tables.get, contexts)):
            total = sum(
                count for symbol, count in table.items() if symbol not in excluded
            ) + len(table)
            bits += math.log2(total / (table[byte] or len(table)))
            if table[byte]:
                break
            excluded.update(table)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None)
@given(
    st.lists(st.text("ab é", min_size=1), min_size=1),
    st.text("abc é", min_size=1),
    st.integers(0, 6),
)
def test_code_lengths_match_reference_and_probabilities_sum_to_one(
    training, text, order
):
    ngram_counts = np.unique(
        extract_ngrams(RaggedArray.of(pa.array(training)), order), return_counts=True
    )
    tree = ContextTree.from_counts(*ngram_counts, order)
    ngrams = extract_ngrams(RaggedArray.of(pa.array([text])), order)
    assert tree.code_lengths(ngrams).sum() == pytest.approx(
        reference_bits(training, text, order)
    )
    assert np.exp2(
        -tree.code_lengths((ngrams[-1] & ~0xFF) + np.arange(256))
    ).sum() == pytest.approx(1)


def test_classifies_held_out_documents_without_label_leakage(
    spark, tmp_path, city_archive
):
    rows = stored_rows(city_archive)
    true_labels = {
        doc_id: lang
        for doc_id, _, lang, *_ in rows
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    mislabelled_rows = [
        (doc_id, text, "wrong" if doc_id in true_labels else lang)
        for doc_id, text, lang, *_ in rows
    ]
    predictions = collect_dicts(
        queries.language_id(
            spark, write_corpus(tmp_path, documents=documents(spark, mislabelled_rows))
        )
    )
    assert {
        row["doc_id"] for row in predictions if row["held_out"]
    } == true_labels.keys()
    assert sum(
        row["lang_pred"] == true_labels.get(row["doc_id"]) for row in predictions
    ) >= 0.98 * len(true_labels)
    assert all(
        0 <= row["score"] <= 1 and row["lang_pred"] != "wrong" for row in predictions
    )


def test_texts_without_letters_are_undetermined_and_unseen_scripts_are_filtered_out(
    spark,
):
    mixed_language_text = generate_text(1, 100, "aa") + generate_text(1, 2000, "bb")
    docs_df = make_edge_case_docs(
        spark,
        [
            *LABELLED_ROWS,
            (70, "это другой язык"),
            (71, mixed_language_text),
            (72, None, "dd"),
            (73, "", "dd"),
        ],
    )
    model = LanguageModel.fit(docs_df)
    assert model.languages == tuple(SYLLABLES)
    predictions = collect_tuples(
        identify_languages(docs_df, model).select("doc_id", "lang_pred", "score")
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + len(LABELLED_ROWS) + 4
    assert {row for row in predictions if row[1] == "und"} == {
        (doc_id, "und", 0) for doc_id in (0, 1, 2, 4, 72, 73, None)
    }
    assert (71, "bb", 1) in predictions

    filtered_df = filter_by_language_confidence(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.filter("doc_id >= 70 OR doc_id < 3"),
        docs_df.filter("doc_id = 71 OR doc_id > 73 OR doc_id < 0"),
    )


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    for training_df, expected in (
        (docs_df, ("mm", 0.5)),
        (docs_df.limit(0), ("und", 0)),
    ):
        predictions_df = identify_languages(docs_df, LanguageModel.fit(training_df))
        assert (
            collect_tuples(predictions_df.select("lang_pred", "score"))
            == [expected] * 2
        )
    assert_same_rows(
        filter_by_language_confidence(docs_df, LanguageModel.fit(docs_df.limit(0))),
        docs_df,
    )


def test_training_sample_is_bounded_and_covers_every_language(spark):
    model = LanguageModel.fit(
        documents(spark, [*LABELLED_ROWS, (1, "rare", "dd")]), sample_bytes=8000
    )
    sample_sizes = [tree.levels[0].counts.sum() for tree in model.trees.value]
    assert (
        all(2000 <= size <= 4000 for size in sample_sizes[:3]) and sample_sizes[3] == 4
    )


def test_null_ids_and_heavy_duplication_do_not_affect_training_sample(spark):
    def fit_ngram_counts(rows) -> list[list[int]]:
        model = LanguageModel.fit(documents(spark, rows), sample_bytes=8000)
        return [tree.levels[0].counts.tolist() for tree in model.trees.value]

    null_id_rows = [(None, text, lang) for _, text, lang in LABELLED_ROWS]
    assert fit_ngram_counts(null_id_rows + null_id_rows[:30] * 50) == fit_ngram_counts(
        LABELLED_ROWS
    )
