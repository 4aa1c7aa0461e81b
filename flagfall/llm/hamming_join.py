"""Multi-index Hamming distance self-join on signatures (Norouzi, Punjani and Fleet, 2012).

Each signature is split into chunks. If two signatures differ in fewer than ``chunks * (chunk_errors + 1)`` symbols,
then by the pigeonhole principle they differ in at most ``chunk_errors`` symbols of some chunk. Each chunk is therefore
hashed once for every way of omitting that many symbols, so every such pair collides in at least one bucket.

The functions expect a materialized table of unique ``node`` and ``signature``. Large buckets are neither truncated nor
assigned to a single task.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import RaggedArray, mix64, odd_constants, lengths_to_offsets
from flagfall.llm.bloom import BloomFilter
from flagfall.llm.minhash import SYMBOL_DTYPE
from flagfall.llm.tasks import map_batches
from flagfall.operators.joins import look_up
from flagfall.workspace import materialize

_SIGNATURE_BATCH_SIZE = 1024

# Number of buckets aggregated per task, which takes about 20 MB.
_BUCKETS_PER_TASK = 500_000


@dataclass(frozen=True)
class HammingIndex:
    """Index parameters: the signature chunk layout and the number of bucket members per side of a comparison tile."""

    chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1
    tile_side: int = 256

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @functools.cached_property
    def probes(self) -> np.ndarray:
        """The signature positions that must match, with one row per chunk and combination of omitted positions."""
        positions = np.array(
            list(
                itertools.combinations(
                    range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
                )
            )
        )
        return np.concatenate(
            [positions + chunk * self.chunk_symbols for chunk in range(self.chunks)]
        )

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        return RaggedArray.of(signatures, SYMBOL_DTYPE).data.reshape(-1, self.symbols)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return the bucket hash for each signature and probe."""
        hashes = odd_constants(len(self.probes), family=2)
        for positions, multiplier in zip(
            self.probes.T, odd_constants(self.chunk_symbols, family=3)
        ):
            hashes = hashes + signatures.take(positions, axis=1) * multiplier
        return mix64(hashes).view(np.int64)


def bucket_members(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Return ``bucket``, ``node`` and bucket ``size`` for every bucket with more than one node."""
    signatures = nodes.select("node", "signature")
    bucket_sizes = materialize(_find_colliding_buckets(signatures, index))
    assign_buckets = functools.partial(
        _assign_to_buckets, index, BloomFilter.of(bucket_sizes, "bucket")
    )
    assignments = map_batches(signatures, assign_buckets, "bucket bigint, node bigint")
    return look_up(
        assignments, bucket_sizes, "bucket", ["node"], side_rows=bucket_sizes.count()
    )


def _find_colliding_buckets(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Return every ``bucket`` with more than one node, along with its ``size``.

    Nearly all buckets are singletons, so a groupBy would build a hash table of every bucket in a task's input without
    reducing the shuffle. Instead, buckets are packed into arrays and partitioned by hash range. The number of ranges
    grows with the node count, which keeps partition size bounded.
    """
    required_ranges = math.ceil(nodes.count() * len(index.probes) / _BUCKETS_PER_TASK)
    ranges = max(required_ranges, nodes.sparkSession.sparkContext.defaultParallelism)
    pack = functools.partial(_pack_buckets, index, ranges)
    packed_buckets = map_batches(
        nodes.select("signature"), pack, "range int, buckets binary, sizes binary"
    )
    return map_batches(
        packed_buckets.repartitionById(ranges, "range"),
        _sum_bucket_counts,
        "bucket bigint, size bigint",
    )


def find_pairs_within_radius(
    members: DataFrame,
    nodes: DataFrame,
    index: HammingIndex,
    homes: int = 1,
    slack: int = 0,
) -> DataFrame:
    """Return each pair within the radius that differs in ``label`` once, as a ``node`` and its ``partners``.

    All partners in a row map to the same partition (node id modulo ``homes``). Each bucket is split into blocks of
    about ``tile_side`` members, and each pair of blocks forms a tile that any task can process. The bucket's most
    frequent label gets separate blocks that are never paired with each other, so the cost of a large group that is
    already connected is linear in its size.

    Pairs up to ``slack`` symbols beyond the radius are also returned if they share a bucket. Nearly all of them do,
    because the radius assumes the worst case of mismatches spread evenly across the chunks.
    """
    labelled = members.select("bucket", "node").join(
        nodes.select("node", "label", "signature"), "node"
    )
    multi_label_buckets = (
        labelled.groupBy("bucket", "label")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.max_by("label", "n").alias("main_label"),
            F.ceil(F.max("n") / index.tile_side).alias("main_strips"),
            F.ceil((F.sum("n") - F.max("n")) / index.tile_side).alias("other_strips"),
        )
        .filter("other_strips > 0")
    )
    is_main_label = F.col("label") == F.col("main_label")
    main_blocks = F.col("main_strips")
    other_blocks = F.col("other_strips")
    node_hash = F.xxhash64("node")
    block_id = F.when(
        is_main_label, other_blocks + F.pmod(node_hash, main_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(is_main_label, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    tiles = (
        look_up(labelled, multi_label_buckets, "bucket", ["node"])
        .select(
            "bucket",
            "node",
            "label",
            "signature",
            block_id.alias("strip"),
            F.explode(paired_block_ids).alias("faced"),
        )
        .withColumns(
            {"low": F.least("strip", "faced"), "high": F.greatest("strip", "faced")}
        )
        # Repartition by tile to avoid skew: a shuffle join could leave all of a bucket's tiles in one task.
        .repartition("bucket", "low", "high")
        .groupBy("bucket", "low", "high")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("strip", "node", "label", "signature"))
            ).alias("members")
        )
        .filter(F.size("members") > 1)
    )
    compare = functools.partial(_compare_tiles, index, homes, index.radius + slack)
    return map_batches(tiles, compare, "node bigint, partners array<bigint>")


def _with_buckets(
    index: HammingIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SIGNATURE_BATCH_SIZE):
            sub_batch = batch.slice(start, _SIGNATURE_BATCH_SIZE)
            yield sub_batch, index.buckets(index.matrix(sub_batch["signature"])).ravel()


def _pack_buckets(
    index: HammingIndex, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Pack bucket counts by hash range, pre-aggregating each sub-batch so hot buckets do not skew their partition."""
    for _, bucket_hashes in _with_buckets(index, batches):
        buckets, sizes = np.unique(bucket_hashes.view(np.uint64), return_counts=True)
        range_ids, starts = np.unique((buckets >> 32) * ranges >> 32, return_index=True)
        offsets = np.append(starts, len(buckets))
        yield range_ids.astype(np.int32), *(
            RaggedArray(values, offsets).to_binary()
            for values in (buckets, sizes.astype(np.int32))
        )


def _sum_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    partial_counts = [
        (
            RaggedArray.of(batch["buckets"], np.int64).data,
            RaggedArray.of(batch["sizes"], np.int32).data,
        )
        for batch in batches
    ]
    if partial_counts:
        buckets, sizes = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(buckets)
        buckets, sizes = buckets[order], sizes[order]
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        totals = np.add.reduceat(sizes, starts, dtype=np.int64)
        yield buckets[starts[totals > 1]], totals[totals > 1]


def _assign_to_buckets(
    index: HammingIndex, wanted: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch, buckets in _with_buckets(index, batches):
        match_indices = wanted.select(buckets)
        yield buckets[match_indices], batch["node"].take(
            match_indices // len(index.probes)
        )


def _compare_tiles(
    index: HammingIndex, homes: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        members = batch["members"].flatten()
        block_ids, nodes, labels = (
            members.field(name).to_numpy() for name in ("strip", "node", "label")
        )
        signatures = index.matrix(members.field("signature"))
        bounds = itertools.pairwise(
            lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        )
        tiles = zip(*(batch[name].to_numpy() for name in ("bucket", "low", "high")))
        for (start, end), (bucket, low, high) in zip(bounds, tiles):
            left, right = (
                start + np.flatnonzero(block_ids[start:end] == block_id)
                for block_id in (low, high)
            )
            is_candidate = (
                _hamming_distances(signatures[left], signatures[right]) <= reach
            )
            is_candidate &= labels[left, None] != labels[right]
            rows, columns = np.nonzero(
                np.triu(is_candidate) if low == high else is_candidate
            )
            if len(rows):
                left, right = left[rows], right[columns]
                # A pair collides in many buckets. To deduplicate, only the bucket of its first matching probe emits it.
                first_probe = (
                    (signatures[left] == signatures[right])[:, index.probes.T]
                    .all(axis=1)
                    .argmax(axis=1)
                )
                is_first_bucket = (
                    index.buckets(signatures[start:end])[left - start, first_probe]
                    == bucket
                )
                yield _group_by_node_and_partition(
                    nodes[left[is_first_bucket]], nodes[right[is_first_bucket]], homes
                )


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = (
        np.ascontiguousarray(left.T)[:, :, None]
        != np.ascontiguousarray(right.T)[:, None, :]
    )
    return mismatches.view(np.uint8).sum(
        axis=0, dtype=np.min_scalar_type(len(mismatches))
    )


def _group_by_node_and_partition(
    nodes: np.ndarray, partners: np.ndarray, homes: int
) -> tuple:
    order = np.lexsort((partners % homes, nodes))
    nodes, partners = nodes[order], partners[order]
    starts = np.flatnonzero(
        np.diff(nodes, prepend=0) | np.diff(partners % homes, prepend=-1)
    )
    return (
        nodes[starts],
        RaggedArray(partners, np.append(starts, len(partners))).to_lists(),
    )
