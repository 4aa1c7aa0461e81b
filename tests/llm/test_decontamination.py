"""Tests for benchmark decontamination, checked against a brute-force comparison of document and item n-grams."""

import itertools
import random

import pytest

from flagfall.llm import bloom, queries
from flagfall.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from flagfall.operators import joins
from flagfall.session import create_local_df
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    make_edge_case_docs,
    documents,
    generate_text,
    replace_words,
    stored_rows,
)

BENCHMARK_ITEM = generate_text("item", 13, "cc")


def benchmark(spark, rows):
    return create_local_df(spark, rows, {"item_id": "bigint", "text": "string"})


def overlaps(text: str, item: str) -> bool:
    doc_ngrams, item_ngrams = (
        [words[n : n + 13] for n in range(len(words) - 12)]
        for words in (text.split(), item.split())
    )
    return any(
        sum(a != b for a, b in zip(*pair)) <= 2
        for pair in itertools.product(doc_ngrams, item_ngrams)
    )


@pytest.mark.parametrize("large", [False, True])
def test_overlaps_match_brute_force_for_small_and_large_benchmarks(
    spark, monkeypatch, large
):
    if large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(bloom, "_MAX_ADDRESS_BITS", 1)
    rng = random.Random(3)
    items = [
        BENCHMARK_ITEM,
        *(" ".join(rng.choices("ab", k=rng.randint(13, 20))) for _ in range(4)),
    ]
    texts = [" ".join(rng.choices("aabbc", k=rng.randrange(60))) for _ in range(250)]
    for positions in (
        positions
        for count in (2, 3)
        for positions in itertools.combinations(range(13), count)
    ):
        texts.append(
            f"{generate_text(positions, rng.randrange(20))} {replace_words(BENCHMARK_ITEM, positions)} {generate_text(1, positions[0])}"
        )
    expected = [
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if overlaps(text, item)
    ]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert len(expected) > 100
    assert_same_rows(overlaps_df.select("doc_id", "item_id").distinct(), expected)


def test_overlap_spans_handle_casing_punctuation_short_items_and_edge_cases(spark):
    short_item = generate_text("short", 9, "bb")
    cjk_item = "これは試験のために作られた短い文章です"
    items_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (2, short_item),
            (None, cjk_item),
            (4, None),
            (5, ""),
            (6, "la la la"),
        ],
    )
    extra_rows = [
        (60, f"{generate_text('far', 100_000)} {BENCHMARK_ITEM}"),
        (61, "So: “" + BENCHMARK_ITEM.upper().replace(" ", " —\n") + "”"),
        (61, generate_text("same id, clean text")),
        (None, f"{short_item} and again {short_item}"),
        (63, replace_words(short_item, [4])),
        *[(64, f"前置き{cjk_item}。")] * 2,
    ]
    docs_df = make_edge_case_docs(spark, extra_rows)
    expected = [
        (60, 1, 100_000, 100_013),
        (61, 1, 1, 14),
        (None, 2, 0, 9),
        (None, 2, 11, 20),
        (64, None, 3, 22),
    ]
    assert_same_rows(
        find_overlaps(docs_df, items_df).select(
            "doc_id", "item_id", "start_word", "end_word"
        ),
        expected,
    )
    assert_same_rows(
        drop_contaminated(docs_df, items_df),
        make_edge_case_docs(spark, [extra_rows[2], extra_rows[4]]),
    )


def test_finds_many_items_in_one_document_and_one_item_across_many_documents(spark):
    chunks = [generate_text(n, 30, "cc") for n in range(3000)]
    concatenated = [(7, "\n".join(chunks))]
    columns = [
        "doc_id",
        "item_id",
        "start_word",
        "end_word",
        "matched_words",
        "item_words",
    ]
    single_doc_overlaps_df = find_overlaps(
        documents(spark, concatenated), benchmark(spark, enumerate(chunks))
    )
    assert_same_rows(
        single_doc_overlaps_df.select(columns),
        [(7, n, 30 * n, 30 * n + 30, 30, 30) for n in range(3000)],
    )
    single_item_overlaps_df = find_overlaps(
        documents(spark, enumerate(chunks)), benchmark(spark, concatenated)
    )
    assert_same_rows(
        single_item_overlaps_df.select(columns),
        [(n, 7, 0, 30, 30, 90_000) for n in range(3000)],
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("######",))


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_tuples(
        flag_contaminated(documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, []))
    ) == [(1, False, 0, 0, 0)]


def test_flags_all_verbatim_matches_and_few_others_in_sample_corpus(
    spark, city_archive
):
    items = [text for _, text in stored_rows(city_archive, "benchmark")]
    verbatim_ids = {
        doc_id
        for doc_id, text, *_ in stored_rows(city_archive)
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, city_archive).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(verbatim_ids)
    )
