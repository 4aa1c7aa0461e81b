"""Near-duplicate document detection using a Hamming join on MinHash signatures.

1. Collapse documents with identical shingle sets into one *node*, so exact duplicates add no further cost.
2. Hash the node signatures into the buckets of a multi-index (see ``hamming_join``).
3. Compare each bucket member with the bucket's most central node. This connects most of each near-duplicate group
   with about one comparison per document.
4. Prune hot buckets, such as those caused by a common header, of members that provably have no further edges in them.
5. Use the Hamming join to find all pairs within its radius that are not yet connected, and compare those too.

Every edge is verified against the full shingle sets. At a similarity of exactly 0.75, signatures differ in 30 of their
120 symbols on average. All pairs within the default radius of 47 are found, and pairs that share a bucket are compared
up to a distance of 57. About 3 in 100 million pairs at that similarity exceed this distance.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.graphs.components import label_components
from flagfall.llm.arrays import RaggedArray
from flagfall.llm.documents import ROW_KEY, join_by_row_key, row_key
from flagfall.llm.hamming_join import (
    HammingIndex,
    bucket_members,
    find_pairs_within_radius,
)
from flagfall.llm.minhash import are_similar, shingle_sets, compute_signatures
from flagfall.llm.tasks import map_batches, rebatch_by_text_size
from flagfall.operators.joins import broadcast_if_small, look_up, measured
from flagfall.workspace import materialize, materialize_and_clean_up


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their word shingles have Jaccard similarity of at least ``percent``.

    ``home_bytes`` is the approximate amount of text a task holds while verifying candidate pairs. Buckets with more
    than ``crowd_size`` members are pruned before pairwise comparison. Neither setting affects the result. Texts are
    also compared if their signatures share a bucket and are up to ``slack`` symbols beyond the index radius.
    """

    shingle_words: int = 5
    percent: int = 75
    index: HammingIndex = HammingIndex()
    home_bytes: int = 32 << 20
    crowd_size: int = 2048
    slack: int = 10

    def __post_init__(self):
        mean_distance = self.index.symbols * (1 - self.percent / 100)
        if self.index.radius < mean_distance + 3 * math.sqrt(
            mean_distance * self.percent / 100
        ):
            raise ValueError(
                "the index would miss many pairs of that similarity: use shorter chunks or more errors"
            )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` flags the row with that id. Full
    texts are compared. A text that is null or has no words has no shingles and matches nothing. Each row is evaluated
    on its own text, so duplicate rows get identical results. A null id is used as the component id only if all ids in
    the group are null. Other columns are ignored.
    """
    doc_id = F.col("row_key.doc_id")
    component_id = F.col("survivor.doc_id")
    return materialize_and_clean_up(lambda: _with_survivors(docs, similarity)).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per ``group_near_duplicates`` group, even if several rows share its minimum id."""
    duplicate_keys = materialize_and_clean_up(
        lambda: _find_duplicate_keys(docs, similarity)
    )
    unique_docs = join_by_row_key(
        docs, broadcast_if_small(duplicate_keys, duplicate_keys.count()), "anti"
    )
    tied_keys = duplicate_keys.filter("kept")
    if not (count := tied_keys.count()):
        return unique_docs
    tied_docs = join_by_row_key(docs, broadcast_if_small(tied_keys, count), "semi")
    return unique_docs.union(
        tied_docs.groupBy(row_key(tied_docs))
        .agg(F.first(F.struct("*")).alias("row"))
        .select("row.*")
    )


def _find_duplicate_keys(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``row_key`` that has rows to drop, with ``kept`` set if one of its rows should be retained."""
    rows = (
        _with_survivors(docs, similarity)
        .filter("n_shingles > 0")
        .withColumn("kept", F.expr("row_key = survivor"))
    )
    return rows.groupBy("row_key", "kept").count().filter("NOT kept OR count > 1")


def _with_survivors(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``row_key`` and ``n_shingles``, with the key of its group's canonical row as ``survivor``."""
    minhashes = materialize(
        map_batches(
            docs.select(row_key(docs).alias("row_key"), "text"),
            functools.partial(_compute_minhashes, similarity),
            f"row_key {ROW_KEY}, n_shingles bigint, set_hash binary, signature binary",
        )
    )
    nodes = materialize(
        minhashes.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(
            F.min(
                F.struct(F.isnull("row_key.doc_id").alias("has_no_id"), "row_key")
            ).alias("least"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    labelled = materialize(
        nodes.join(_find_connected_components(docs, nodes, similarity), "node", "left")
        .filter("copies > 1 OR label IS NOT NULL")
        .select("set_hash", "least", F.coalesce("label", "node").alias("label"))
    )
    survivors = labelled.groupBy("label").agg(
        F.min("least")["row_key"].alias("survivor")
    )
    survivors_by_set = look_up(labelled, survivors, "label", ["set_hash"]).select(
        "set_hash", "survivor"
    )
    joined = look_up(minhashes, survivors_by_set, "set_hash", ["row_key"], "left")
    return joined.select(
        "row_key", "n_shingles", F.coalesce("survivor", "row_key").alias("survivor")
    )


def _compute_minhashes(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in rebatch_by_text_size(batches):
        sets = RaggedArray.join(shingle_sets(batch["text"], similarity.shingle_words))
        signatures = [
            row.tobytes() for row in compute_signatures(sets, similarity.index.symbols)
        ]
        yield batch["row_key"], sets.lengths, list(
            map(xxhash.xxh3_128_digest, sets)
        ), signatures


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` that shares a bucket with another node."""
    centrality = F.sum("size").over(Window.partitionBy("node"))
    members = materialize(
        bucket_members(nodes, similarity.index).withColumn("centrality", centrality)
    )
    candidate_ids = members.select("node").distinct()
    candidate_nodes = materialize(
        nodes.select("node", "least.row_key", "signature").join(candidate_ids, "node")
    )

    candidate_keys = broadcast_if_small(
        candidate_nodes.select("node", "row_key"), candidate_nodes.count()
    )
    candidate_docs = join_by_row_key(
        docs.select("doc_id", "text"), candidate_keys, "inner"
    ).select("node", "text")
    texts = materialize(
        candidate_docs.dropDuplicates(["node"]).withColumn(
            "bytes", F.octet_length("text")
        )
    )
    text_bytes = texts.agg(F.sum("bytes")).first()[0] or 0
    # Use an odd partition count: node ids differ mostly in their high bits, which only an odd modulus fully uses.
    num_partitions = (
        max(
            text_bytes // similarity.home_bytes,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        | 1
    )

    def verify_pairs(pairs: DataFrame, labelled_texts: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(
            pairs, labelled_texts, similarity, num_partitions
        )

    centres = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("centre")
    )
    centre_pairs = (
        look_up(members, centres, "bucket", ["node"])
        .filter("node != centre")
        .groupBy("centre", F.col("node") % num_partitions)
        .agg(F.collect_set("node").alias("partners"))
        .select(F.col("centre").alias("node"), "partners")
    )
    edges = verify_pairs(centre_pairs, texts.withColumn("label", F.col("node")))
    partial_components = materialize(
        label_components(
            candidate_nodes.withColumn("label", F.col("node")).drop("row_key"),
            "label",
            edges,
        )
    )

    labels = partial_components.select("node", "label")
    texts = texts.join(measured(labels), "node")
    pruned_members = _prune_hot_buckets(members, texts, similarity)
    candidate_pairs = find_pairs_within_radius(
        pruned_members,
        partial_components,
        similarity.index,
        num_partitions,
        similarity.slack,
    )
    return label_components(labels, "label", verify_pairs(candidate_pairs, texts))


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``bucket`` and ``node``, excluding hot-bucket members that cannot match another label in that bucket.

    A node can only overlap a differently labelled node on its ``foreign`` shingles: those that occur under multiple
    labels in the hot buckets. A page that shares only boilerplate has far too few of them to reach the threshold.
    """
    is_hot = F.col("size") > similarity.crowd_size
    hot_members, other_members = (
        members.filter(condition).select("bucket", "node")
        for condition in (is_hot, ~is_hot)
    )
    if hot_members.isEmpty():
        return other_members

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_text_size(batches):
            sets = RaggedArray.join(
                shingle_sets(batch["text"], similarity.shingle_words)
            )
            yield sets.data.view(np.int64), *(
                np.repeat(batch[name], sets.lengths) for name in ("node", "label")
            )

    hot_texts = texts.join(hot_members.select("node").distinct(), "node").repartition(
        "node"
    )
    shingles = map_batches(
        hot_texts, explode_shingles, "shingle bigint, node bigint, label bigint"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("is_foreign")
    )
    shingle_counts = materialize(
        look_up(
            shingles, shingle_flags.filter("is_foreign"), "shingle", ["node"], "left"
        )
        .groupBy("node")
        .agg(F.count("*").alias("n_shingles"), F.count("is_foreign").alias("foreign"))
    )
    members_with_counts = hot_members.join(shingle_counts, "node")
    min_set_sizes = members_with_counts.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest")
    )
    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("smallest") - F.col("foreign"), F.lit(0)
    )
    can_match = 100 * F.col("foreign") >= similarity.percent * min_union_size
    candidates = look_up(members_with_counts, min_set_sizes, "bucket", ["node"]).filter(
        can_match
    )
    return other_members.union(materialize(candidates.select("bucket", "node")))


def _verify_candidate_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    num_partitions: int,
) -> DataFrame:
    """Compare each ``node`` in ``pairs`` with its ``partners`` and return the verified edges between labels.

    Build-side texts are partitioned by node id modulo ``num_partitions``, and all partners in a row share a partition.
    The probe-side text is sent to that partition, so it is shuffled once for all those partners instead of per pair.
    """
    texts = texts.select("node", "label", "text")
    build_side = texts.withColumn("home", F.col("node") % num_partitions)
    probe_side = pairs.join(texts, "node").withColumn(
        "home", F.get("partners", 0) % num_partitions
    )
    partitioned = (
        build_side.unionByName(probe_side, allowMissingColumns=True)
        .repartitionById(num_partitions, F.col("home").cast("int"))
        .sortWithinPartitions(F.isnotnull("partners"))
    )
    # A group's spanning edges depend on row order. Materialize them per task so they cannot mix with a retry's output.
    return materialize(
        map_batches(
            partitioned,
            functools.partial(_compare_shingle_sets, similarity),
            "one bigint, other bigint",
        )
    )


def _compare_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the verified edges of one partition, using union-find to skip pairs this task has already connected."""
    build_table: dict[int, tuple[int, np.ndarray]] = {}
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while (parent := parents.get(label, label)) != label:
            parents[label] = label = parents.get(parent, parent)
        return label

    for batch in rebatch_by_text_size(batches):
        edges = []
        rows = zip(*(batch[name].to_pylist() for name in ("node", "label", "partners")))
        for (node, label, partners), shingles in zip(
            rows, shingle_sets(batch["text"], similarity.shingle_words)
        ):
            if partners is None:
                build_table[node] = label, shingles
                continue
            for other_label, other_shingles in map(build_table.__getitem__, partners):
                low, high = sorted((find_root(label), find_root(other_label)))
                if low != high and are_similar(
                    shingles, other_shingles, similarity.percent
                ):
                    parents[high] = low
                    edges.append((high, low))
        if edges:
            yield tuple(zip(*edges))
