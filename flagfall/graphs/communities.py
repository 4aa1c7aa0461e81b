"""Modularity-based community detection for service areas: groups of zones within which passengers mostly travel.

Based on the Louvain method. Zones move to their best neighbouring community, then whole communities do the same,
until neither improves modularity. All moves in an iteration are scored with one join and aggregation and applied in
parallel. Because parallel moves can conflict, an iteration is accepted only if it increases modularity, and is
otherwise retried with the top half of its moves by gain. The single best move always succeeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.quantiles import value_counts
from flagfall.operators.zones import ZoneLookup
from flagfall.schemas import ROUTE_KEY
from flagfall.workspace import checkpoint, materialize, materialize_and_clean_up

# A move is applied only if its modularity gain exceeds this threshold.
MIN_GAIN = 1e-5


def zone_communities(clean: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Return each zone's trip count, community (labelled by its minimum zone ID) and intra-community trip count.

    The result is deterministic, cannot be improved by moving one zone, and is at least as good as grouping by borough.
    """
    return materialize_and_clean_up(lambda: _detect_communities(clean, zones))


def _detect_communities(clean: DataFrame, zones: ZoneLookup) -> DataFrame:
    route_counts = value_counts(
        clean.filter(F.col("pulocationid") != F.col("dolocationid")), *ROUTE_KEY
    )
    symmetric_edges_sql = "stack(2, pulocationid, dolocationid, dolocationid, pulocationid) AS (node, other)"
    graph = _Graph.of(route_counts.selectExpr(symmetric_edges_sql, "trips"))

    nodes = graph.degrees.withColumn("community", F.col("node"))
    if graph.size:
        nodes_with_borough = graph.degrees.join(
            zones.join_side(), F.col("node") == F.col("zone_id"), "left"
        )
        borough_baseline = graph.assess(
            nodes_with_borough.withColumn(
                "community", F.min("node").over(Window.partitionBy("borough"))
            )
        )
        best = graph.search(graph.assess(nodes))
        if best.modularity < borough_baseline.modularity:
            best = graph.search(borough_baseline)
        nodes = best.nodes
    else:
        nodes = nodes.withColumn("inside", F.col("degree"))
    return nodes.select(
        F.col("node").alias("zone_id"),
        F.col("degree").alias("trips"),
        F.min("node").over(Window.partitionBy("community")).alias("community_id"),
        F.col("inside").alias("inside_trips"),
    )


@dataclass(frozen=True)
class _CommunityAssignment:
    """A scored assignment of nodes to communities.

    ``nodes`` holds each node's ``degree``, ``community`` and intra-community trip count (``inside``), plus the
    ``target`` and ``gain`` of its best move.
    """

    nodes: DataFrame
    modularity: float
    movers: int


@dataclass(frozen=True)
class _Graph:
    """An undirected graph with each edge stored in both directions. Contracted nodes have self-loops."""

    links: DataFrame
    degrees: DataFrame
    size: int
    total_degree: int

    @classmethod
    def of(cls, edges: DataFrame) -> _Graph:
        edges = checkpoint(
            edges.groupBy("node", "other").agg(F.sum("trips").alias("trips"))
        )
        degrees = edges.groupBy("node").agg(F.sum("trips").alias("degree"))
        return cls(edges, degrees, *degrees.agg(F.count("*"), F.sum("degree")).first())

    def search(self, assignment: _CommunityAssignment) -> _CommunityAssignment:
        """Alternate between moving nodes and merging communities until no merge improves modularity."""
        while True:
            assignment = self.climb(assignment)
            membership = assignment.nodes.select("node", "community")
            community_graph = _Graph.of(
                self.links.join(self._side(membership), "node")
                .join(self._side(membership.toDF("other", "other_community")), "other")
                .selectExpr("community AS node", "other_community AS other", "trips")
            )
            singletons = community_graph.assess(
                community_graph.degrees.withColumn("community", F.col("node"))
            )
            if not singletons.movers:
                return assignment
            merge_mapping = community_graph.climb(singletons).nodes.selectExpr(
                "node AS community", "community AS merged"
            )
            joined = assignment.nodes.join(self._side(merge_mapping), "community")
            assignment = self.assess(joined.withColumn("community", F.col("merged")))

    def climb(self, assignment: _CommunityAssignment) -> _CommunityAssignment:
        """Run the local moving phase until no move gains more than ``MIN_GAIN``."""
        while assignment.movers:
            max_moves = assignment.movers
            while (
                candidate := self._after_moves(assignment, max_moves)
            ).modularity <= assignment.modularity + MIN_GAIN / 2:
                max_moves //= 2
            assignment = candidate
        return assignment

    def assess(self, nodes: DataFrame) -> _CommunityAssignment:
        """Compute modularity and each node's best move from the ``node``, ``degree`` and ``community`` columns."""
        nodes = nodes.select(
            "node",
            "degree",
            "community",
            F.sum("degree").over(Window.partitionBy("community")),
        )
        target_weights = (
            self.links.repartition("node")
            .join(
                self._side(nodes.toDF("node", "degree", "community", "home_degree")),
                "node",
            )
            .join(
                self._side(
                    nodes.toDF("other", "other_degree", "target", "target_degree")
                ),
                "other",
            )
            .groupBy(
                "node", "degree", "community", "home_degree", "target", "target_degree"
            )
            .agg(
                F.sum("trips").alias("trips"),
                F.expr("sum(if(node = other, trips, 0)) AS loops"),
                # Two singletons would just swap communities. Their gains are equal, so only the higher ID moves.
                F.expr(
                    "any(degree = home_degree AND other_degree = target_degree AND node < other) AS waits"
                ),
            )
        )
        degree_fraction = F.col("degree") / self.total_degree
        is_same_community = F.col("target") == F.col("community")
        candidate_move = F.struct(
            (F.col("trips") - degree_fraction * F.col("target_degree")).alias("pull"),
            "target",
        )
        removal_cost = (
            F.col("inside")
            - F.col("loops")
            - degree_fraction * (F.col("home_degree") - F.col("degree"))
        )
        # Use integer sums so that the result does not depend on summation order.
        metrics = {
            "inside": F.sum("inside"),
            "squares": F.sum(
                F.col("degree").cast("decimal(18,0)") * F.col("home_degree")
            ),
            "movers": F.count_if(F.col("gain") > MIN_GAIN),
        }
        observation = Observation()
        scored_nodes = materialize(
            target_weights.groupBy("node", "degree", "community", "home_degree")
            .agg(
                F.sum(F.when(is_same_community, F.col("trips")).otherwise(0)).alias(
                    "inside"
                ),
                F.sum("loops").alias("loops"),
                F.max(
                    F.when(~is_same_community & ~F.col("waits"), candidate_move)
                ).alias("best"),
            )
            .withColumns(
                {
                    "target": F.col("best.target"),
                    "gain": 2 * (F.col("best.pull") - removal_cost) / self.total_degree,
                }
            )
            .observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        internal_weight, squared_degree_sum, move_count = (
            int(observation.get[name]) for name in metrics
        )
        return _CommunityAssignment(
            scored_nodes,
            (internal_weight * self.total_degree - squared_degree_sum)
            / self.total_degree**2,
            move_count,
        )

    def _after_moves(
        self, assignment: _CommunityAssignment, max_moves: int
    ) -> _CommunityAssignment:
        nodes = assignment.nodes
        should_move = F.col("gain") > MIN_GAIN
        if max_moves < assignment.movers:
            top_moves = (
                nodes.orderBy(F.desc("gain"), "node")
                .limit(max_moves)
                .select("node", F.lit(True).alias("chosen"))
            )
            nodes = nodes.join(self._side(top_moves), "node", "left")
            should_move = F.col("chosen")
        return self.assess(
            nodes.withColumn(
                "community",
                F.when(should_move, F.col("target")).otherwise(F.col("community")),
            )
        )

    def _side(self, nodes: DataFrame) -> DataFrame:
        return broadcast_if_small(nodes, self.size)
