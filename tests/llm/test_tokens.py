"""Tests for tokenization, chunk reuse, the range coder and token files.

Reference token IDs come from running the tokenizers library on unchunked texts.
"""

import functools
import hashlib
import itertools
import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flagfall.llm import bloom, queries
from flagfall.llm import tokenizer as tokenizer_module
from flagfall.llm.arrays import RaggedArray
from flagfall.llm.bpe import decoded, encode_documents, reencode_boundaries
from flagfall.llm.chunking import Chunker
from flagfall.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from flagfall.llm.range_coder import CorruptBlockError, decode_block, encode_block
from flagfall.llm.token_files import read_token_files, write_token_files
from flagfall.llm.tokenizer import TOKEN_ID_DTYPE, SharedTokenizer, WordEncoder
from flagfall.session import create_local_df
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    documents,
    generate_text,
    stored_rows,
    write_corpus,
)

FRAGMENTS = [
    *"   \n\t.,!?#-'sAé1İΣ語😀\x00\x1c\x85\xa0́ 　",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@functools.cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@functools.cache
def encoder(name: str) -> WordEncoder:
    return WordEncoder(library(name).to_str())


def reference_token_ids(name: str, text: str | None, *suffix_ids: int) -> np.ndarray:
    return np.array(
        [*library(name).encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        TOKEN_ID_DTYPE,
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.none() | TEXTS, max_size=5))
def test_word_encoder_matches_reference_tokenizer(name, texts):
    actual = encoder(name).encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(name, text).tolist() for text in texts
    ]


def test_word_cache_collisions_and_resets_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_SLOT_BITS", 2)
    monkeypatch.setattr(tokenizer_module, "_MAX_REMEMBERED_BYTES", 5000)
    word_encoder = WordEncoder(library(WORD_TOKENIZER).to_str())
    for text in (generate_text(seed % 3) for seed in range(9)):
        assert np.array_equal(
            word_encoder.encode(pa.array([text])).data,
            reference_token_ids(WORD_TOKENIZER, text),
        )


def test_unsupported_tokenizers_are_rejected(spark, tmp_path):
    config = json.loads(library(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        SharedTokenizer.load(spark, str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            documents(spark, []),
            SharedTokenizer.load(spark, tokenizer_path(WORD_TOKENIZER)),
        )


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.lists(st.integers(0, 60), max_size=6))
def test_reencode_boundaries_matches_reference_for_any_split(text, offsets):
    chunk_tokens = [
        reference_token_ids(BYTE_TOKENIZER, text[a:b])
        for a, b in itertools.pairwise([0, *sorted(offsets), None])
    ]
    assert (
        reencode_boundaries(encoder(BYTE_TOKENIZER), chunk_tokens).tolist()
        == reference_token_ids(BYTE_TOKENIZER, text).tolist()
    )


def test_chunk_boundaries_depend_on_content_not_offset_or_adjacent_texts():
    def chunk_texts(*texts: str) -> list[str]:
        return [
            chunk.tobytes().decode()
            for chunk in Chunker(64).cut(RaggedArray.of(pa.array(texts)))
        ]

    texts = [generate_text(seed, 300, "cc") for seed in range(20)]
    assert chunk_texts(*texts) == [
        chunk for text in texts for chunk in chunk_texts(text)
    ]
    assert (
        len(set(chunk_texts(texts[0])) - set(chunk_texts("moved " + texts[0])))
        <= 2
        < len(chunk_texts(texts[0])) / 5
    )


@pytest.mark.parametrize("filter_bits", [bloom._MAX_ADDRESS_BITS, 1])
def test_duplicate_chunks_are_reused_without_changing_token_ids(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(bloom, "_MAX_ADDRESS_BITS", filter_bits)
    rng = random.Random(9)
    passages = [
        generate_text("shared", 200, "bb"),
        *("".join(rng.choices(pool, k=900)) for pool in (FRAGMENTS, "語彙ab")),
    ]
    texts = [
        generate_text(n, n)
        + "".join(rng.choices(passages, k=2))
        + generate_text(-n, n % 3)
        for n in range(30)
    ]
    tokenizer = SharedTokenizer.load(spark, tokenizer_path(BYTE_TOKENIZER))
    actual = collect_tuples(
        encode_documents(documents(spark, enumerate(texts)), tokenizer, Chunker(64))
    )
    expected = [reference_token_ids(BYTE_TOKENIZER, text).tobytes() for text in texts]
    assert sorted(row[:2] for row in actual) == list(enumerate(expected))
    assert all(reused_chunks > 10 for *_, reused_chunks in actual)


def test_bpe_round_trip_matches_reference_tokenizer(spark, tmp_path, city_archive):
    rows, expected = stored_rows(city_archive), []
    for doc_id, text, *_ in EDGE_CASE_ROWS + rows:
        ids = reference_token_ids(BYTE_TOKENIZER, text)
        decoded_text = library(BYTE_TOKENIZER).decode(
            ids.tolist(), skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(decoded_text.encode()).hexdigest(),
            )
        )
    actual = queries.bpe_round_trip(
        spark, write_corpus(tmp_path, documents=make_edge_case_docs(spark, rows))
    )
    assert_same_rows(actual.drop("reused_chunks"), expected)


def test_truncated_utf8_decodes_to_replacement_character(spark):
    truncated_ids = reference_token_ids(BYTE_TOKENIZER, "a😀")[:-1]
    df = create_local_df(
        spark, [(truncated_ids.tobytes(),), (None,)], {"ids": "binary"}
    )
    actual = df.select(
        decoded("ids", SharedTokenizer.load(spark, tokenizer_path(BYTE_TOKENIZER)))
    )
    assert_same_rows(
        actual, [(library(BYTE_TOKENIZER).decode(truncated_ids.tolist()),), ("",)]
    )


@pytest.mark.parametrize("count", [0, 1, 511, 512, 1023, 1024, 200_001])
@pytest.mark.parametrize("vocabulary", [1, 3, 49_408, 2**19])
def test_range_coder_round_trips_token_ids(count, vocabulary):
    ids = np.random.default_rng(count).zipf(1.2, count) % vocabulary
    assert np.array_equal(decode_block(encode_block(ids, vocabulary)), ids)


def test_range_coder_approaches_entropy_at_each_context_order():
    random_ids = np.random.default_rng(0).integers(0, 64, (2, 200_000))
    columns_by_entropy = {
        6.0: random_ids[:1],
        3.0: [random_ids[0], random_ids[0] + 100],
        4.0: [random_ids[0], random_ids[1], (random_ids[0] ^ random_ids[1]) + 200],
    }
    for entropy, columns in columns_by_entropy.items():
        ids = np.column_stack(columns).ravel()
        assert entropy <= 8 * len(encode_block(ids, 1000)) / len(ids) <= entropy + 0.5


def test_corrupt_blocks_and_out_of_vocabulary_ids_raise():
    block = encode_block(np.arange(500), 500)
    for corrupt_block in (
        block[:-1],
        block[:40] + bytes([block[40] ^ 1]) + block[41:],
        b"",
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.arange(501), 500)


def test_token_files_keep_edge_case_rows_sorted_across_blocks_and_partitions(
    spark, tmp_path, many_partitions
):
    path = str(tmp_path / "tokens")
    write_token_files(
        make_edge_case_docs(spark),
        path,
        tokenizer_path(WORD_TOKENIZER),
        end_id=60_000,
        block_ids=200,
    )
    assert len(list(Path(path).glob("*.parquet"))) < spark.read.parquet(path).count()
    actual = sorted(
        collect_tuples(read_token_files(spark, path)), key=lambda row: row[1]
    )
    expected = [
        (doc_id, reference_token_ids(WORD_TOKENIZER, text, 60_000).tobytes())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([(doc_id, ids) for doc_id, _, _, ids in actual], expected)
    doc_ids, offsets, lengths, _ = zip(*actual)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(offsets) == list(itertools.accumulate(lengths[:-1], initial=0))


def test_sample_corpus_round_trips_through_token_files(spark, city_archive):
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(stored_rows(city_archive)):
        ids = reference_token_ids(WORD_TOKENIZER, text, 1)
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_file_round_trip(spark, city_archive), expected)
