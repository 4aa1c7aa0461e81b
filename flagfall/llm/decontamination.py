"""Detect benchmark passages in training text, allowing for word substitutions.

A spaced seed hashes the words at a mask's ``#`` positions and ignores those at ``-``. The masks are chosen so that any
overlap within the substitution limit leaves at least one seed intact. The benchmark and the corpus are joined on their
seeds, and each hit's alignment is then verified word by word. Neither side has to fit in memory.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.rows import evaluate_once
from flagfall.llm.arrays import (
    RaggedArray,
    hash_windows,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
)
from flagfall.llm.bloom import BloomFilter
from flagfall.llm.documents import ROW_KEY, join_by_row_key, row_key
from flagfall.llm.tasks import apply_to_texts, map_batches, rebatch_by_text_size
from flagfall.operators.joins import look_up, measured, estimate_size_in_rows
from flagfall.workspace import materialize, materialize_and_clean_up

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# Non-ASCII text: each character of an unspaced script is a word; anything but a letter, digit or mark is a delimiter.
_UNICODE_BREAK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\p{L}\p{N}\p{M}]"
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for finding ``window`` consecutive words that match an item with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than every mask are treated as common
    phrases rather than contamination and are never reported. Masks that could miss an overlap raise ``ValueError``.
    """

    masks: tuple[str, ...] = ("##-####", "##--#-###")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        placements = [
            {start + i for i in offsets}
            for offsets in self.places
            for start in range(self.window - offsets[-1])
        ]
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(seed.isdisjoint(substituted) for seed in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )

    @property
    def places(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    def hash(
        self, words: RaggedArray, wanted: BloomFilter | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each mask, yield the positions in ``words.data`` where it fits within a text, and their seed hashes."""
        for family, offsets in enumerate(self.places):
            seeds = hash_windows(words.data, offsets, family)
            positions = wanted.select(seeds) if wanted else np.arange(len(seeds))
            positions = positions[
                positions + offsets[-1] < words.offsets[words.owners(positions) + 1]
            ]
            yield positions, seeds[positions].view(np.int64)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per span where a document overlaps a benchmark item, given as ``item_id`` and ``text``.

    The columns are ``doc_id``, ``row_key``, ``item_id``, ``start_word`` and the exclusive ``end_word`` in the document,
    ``matched_words`` and ``item_words``. Case and punctuation are ignored, and words are compared by 64-bit hash.
    Texts are never truncated, and null or empty texts match nothing. Duplicate rows on either side count once, null
    ids are preserved, and other columns are ignored.
    """
    return materialize_and_clean_up(lambda: _overlaps(docs, benchmark, seeds))


def _overlaps(docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    item_words = apply_to_texts(_word_hash_lists, "array<bigint>", "text").alias(
        "words"
    )
    items = _add_row_ids(benchmark.select("item_id", item_words))
    item_seeds = materialize(
        _explode_seeds(items, seeds).toDF("item", "item_words", "item_place", "seed")
    )
    seed_filter = BloomFilter.of(item_seeds, "seed")

    passages = _add_row_ids(
        map_batches(
            docs.select(row_key(docs).alias("row_key"), "text"),
            functools.partial(_extract_candidate_passages, seeds, seed_filter),
            f"row_key {ROW_KEY}, first_word bigint, words array<bigint>",
        )
    )
    hits = look_up(
        _explode_seeds(passages, seeds, seed_filter),
        item_seeds,
        "seed",
        ["number"],
        side_rows=item_seeds.count(),
    )
    return _verify_alignments(_align_hits(hits, passages, items), seeds).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count and largest overlap with any one item."""
    overlap_stats = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("row_key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max("matched_words").alias("matched_words"),
            F.max(F.col("matched_words") / F.col("item_words")).alias("item_share"),
        )
    )
    flagged = join_by_row_key(
        docs.select("doc_id", "text"), measured(overlap_stats), "left"
    )
    metric_cols = ["n_items", "matched_words", "item_share"]
    return flagged.select(
        "doc_id", F.isnotnull("n_items").alias("contaminated"), *metric_cols
    ).fillna(0, metric_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that overlap a benchmark item and return the rest unchanged."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, seeds).select("row_key").distinct()
    )
    return join_by_row_key(docs, measured(contaminated_keys), "anti")


def _words(texts: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_BREAK_PATTERN, r" \1 "
    )
    return hash_words(RaggedArray.of(normalized), _IS_WORD_BYTE)


def _word_hash_lists(texts: pa.Array) -> pa.Array:
    words = _words(texts)
    return RaggedArray(words.data.view(np.int64), words.offsets).to_lists()


def _add_row_ids(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("number", F.monotonically_increasing_id()))


def _explode_seeds(
    df: DataFrame, seeds: SpacedSeeds, wanted: BloomFilter | None = None
) -> DataFrame:
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            lists = batch["words"]
            words = RaggedArray(
                lists.flatten().to_numpy().view(np.uint64),
                lengths_to_offsets(lists.value_lengths().to_numpy()),
            )
            for positions, hashes in seeds.hash(words, wanted):
                rows = words.owners(positions)
                yield batch["number"].take(rows), words.lengths[
                    rows
                ], positions - words.offsets[rows], hashes

    schema = "number bigint, n_words int, place int, seed bigint"
    return map_batches(df.select("number", "words"), explode, schema)


def _extract_candidate_passages(
    seeds: SpacedSeeds, wanted: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the words within a window of any seed that passes the Bloom filter. The scan task emits only these."""
    for batch in rebatch_by_text_size(batches):
        words = _words(batch["text"])
        hits = np.sort(
            np.concatenate([positions for positions, _ in seeds.hash(words, wanted)])
        )
        if not len(hits):
            continue
        rows = words.owners(hits)
        starts = np.maximum(hits - seeds.window, words.offsets[rows])
        ends = np.minimum(hits + seeds.window, words.offsets[rows + 1])
        is_disjoint = starts[1:] >= ends[:-1]
        is_first = np.append(True, is_disjoint)
        is_last = np.append(is_disjoint, True)
        rows, starts, lengths = (
            rows[is_first],
            starts[is_first],
            ends[is_last] - starts[is_first],
        )
        passages = RaggedArray(
            words.data[concat_ranges(starts, lengths)].view(np.int64),
            lengths_to_offsets(lengths),
        )
        yield batch["row_key"].take(rows), starts - words.offsets[
            rows
        ], passages.to_lists()


def _align_hits(hits: DataFrame, passages: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct item-to-passage alignments of the hits, with both word arrays sliced to the aligned range.

    A document that contains a whole benchmark is one long passage, which must not be copied once per item.
    """
    position = F.col("place")
    item_position = F.col("item_place")
    before = F.least(position, item_position)
    after = F.least(F.col("n_words") - position, F.col("item_words") - item_position)
    span_cols = {
        "skipped": position - before,
        "item_skipped": item_position - before,
        "length": before + after,
    }
    alignments = (
        hits.withColumns(span_cols)
        .select("number", "item", "item_words", *span_cols)
        .distinct()
    )

    with_words = alignments.join(passages, "number").withColumn(
        "words", F.expr("slice(words, skipped + 1, length)")
    )
    item_texts = items.toDF("item_id", "item_text", "item")
    item_rows = estimate_size_in_rows(items, 8 * F.size("words"))
    with_item_text = look_up(
        with_words, item_texts, "item", ["number"], side_rows=item_rows
    )
    return with_item_text.withColumn(
        "item_text", F.expr("slice(item_text, item_skipped + 1, length)")
    )


def _verify_alignments(alignments: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep the alignments that have at least one window within the substitution limit."""
    match_mask, matched, item_words, offset, length = map(
        F.col, ("agrees", "matched", "item_words", "skipped", "length")
    )
    window = F.least(item_words, F.lit(seeds.window))
    max_mismatches = F.when(item_words >= seeds.window, seeds.substitutions).otherwise(
        0
    )

    def is_overlap(start: Column) -> Column:
        return (
            F.size(F.array_remove(F.slice(match_mask, start + 1, window), True))
            <= max_mismatches
        )

    starts = F.filter(
        F.when(length >= window, F.sequence(F.lit(0), length - window)), is_overlap
    )
    covered = F.array_distinct(
        F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + window - 1))
        )
    )
    return (
        alignments.select(
            "*",
            evaluate_once(
                agrees=F.zip_with(
                    "words", "item_text", lambda left, right: left == right
                )
            ),
        )
        .select(
            "*",
            evaluate_once(
                matched=F.filter(covered, lambda position: F.get(match_mask, position))
            ),
        )
        .filter(F.size(matched) > 0)
        .select(
            "row_key.doc_id",
            "row_key",
            "item_id",
            (F.col("first_word") + offset + F.array_min(matched)).alias("start_word"),
            (F.col("first_word") + offset + F.array_max(matched) + 1).alias("end_word"),
            F.size(matched).cast("bigint").alias("matched_words"),
            item_words.cast("bigint").alias("item_words"),
        )
    )
