"""Join-based connected components, with an iteration count that is logarithmic in the path length."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.joins import look_up
from flagfall.workspace import materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``node`` in a forest of ``node`` and ``parent`` pairs. Root nodes have no row.

    Uses pointer jumping: each iteration doubles the distance covered, and nodes that reach their root become inactive.
    """
    active = materialize(
        parents.select(
            "node", F.col("parent").alias("root"), F.lit(False).alias("arrived")
        )
    )
    resolved, node_count = [], active.count()
    while True:
        ancestors = functools.reduce(DataFrame.union, resolved, active).toDF(
            "root", "beyond", "arrived"
        )
        updated = materialize(
            look_up(
                active.drop("arrived"), ancestors, "root", ["node"], "left", node_count
            )
            .select("node", F.coalesce("beyond", "root").alias("root"), "arrived")
            .fillna(True, ["arrived"])
        )
        resolved.append(updated.filter("arrived"))
        active = updated.filter("NOT arrived")
        if active.isEmpty():
            return functools.reduce(DataFrame.union, resolved).drop("arrived")


def _relabel(
    df: DataFrame, column: str, roots: DataFrame, max_root_rows: int
) -> DataFrame:
    """Replace each node in ``column`` with its root. ``max_root_rows`` is an upper bound on the size of ``roots``."""
    joined = look_up(
        df, roots.toDF(column, "_root"), column, df.columns, "left", max_root_rows
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def label_components(df: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the minimum node of its connected component.

    ``edges`` has two node columns of any orderable type. Each iteration attaches every node to its minimum neighbour,
    contracts the resulting trees to their roots, and continues with the remaining edges between trees.
    """
    while True:
        endpoint_cols = edges.columns
        edges = edges.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
        edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
        if not (edge_count := edges.count()):
            return df
        roots = find_roots(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent"))
        )
        df = _relabel(df, column, roots, edge_count)
        # Salt with a per-edge hash so that edges relabelled to the same endpoint can still be spread across tasks.
        edges = edges.withColumn("link", F.xxhash64("high", "low"))
        edges = _relabel(
            _relabel(edges, "high", roots, edge_count), "low", roots, edge_count
        ).drop("link")
