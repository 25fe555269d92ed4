"""Path algorithms for graphs of any depth, including cyclic ones. Edges have ``src`` and ``dst``.

Each iteration can double the known path length, so a chain of n hops takes about log n iterations
rather than n. Every iteration is materialized to shared storage, which keeps query plans short and
limits recomputation after an executor failure to part of one iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.operators.lookups import join_lookup
from instep.runtime import collect_bounded, materialize

# A link is replaced by the next node's links only if both nodes have at most this many, or the
# next node has at most one. Links to and from hubs (high-degree nodes) are retained and still
# propagate the hub's result, which avoids join fan-out across a hub's neighbours.
MAX_LINKS_TO_BYPASS = 16

# Maximum ratio of rows joined by a multi-hop stride to rows joined by the equivalent single hops.
MAX_STRIDE_OVERHEAD = 4

# Distances around a cycle double on each iteration, so cap them above any real path length.
_INFINITE_DISTANCE = 1 << 40


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its undirected component.

    A node's parent is its lowest neighbour. Each iteration points it at its grandparent and moves
    its other edges to its parent, until only stars remain. No task collects all of a hub's edges.
    """
    endpoints = F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias(
        "root"
    )
    links = materialize(
        edges.filter(F.col("src") != F.col("dst")).select(*endpoints), "components"
    )
    while True:
        parents = links.groupBy("node").agg(F.min("root").alias("parent"))
        new_dst = F.coalesce("grandparent", "root")
        new_src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        has_moved = (F.col("root") != F.col("parent")) | F.col(
            "grandparent"
        ).isNotNull()
        next_links = (
            links.join(parents, "node")
            .join(parents.toDF("root", "grandparent"), "root", "left")
            .groupBy(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("root"),
            )
            .agg(F.max(has_moved).alias("moved"))
        )
        next_links = materialize(next_links, "components")
        links = next_links.filter(F.col("node") != F.col("root")).drop("moved")
        if next_links.filter("moved").isEmpty():
            return links


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable pair of distinct nodes, with the minimum hop count as ``distance``.

    A shortest path of up to n + k hops is one of exactly n followed by one of at most k, so each
    iteration extends only the frontier (the longest paths so far). When cheap enough, k equals n.
    """
    not_self_loop = F.col("src") != F.col("dst")
    one_hop = (
        edges.select("src", "dst")
        .filter(not_self_loop)
        .distinct()
        .withColumn("distance", F.lit(1))
    )
    known = frontier = materialize(one_hop, "paths")
    depth = 1
    while stride := _affordable_stride(frontier, known):
        extensions = known.filter(F.col("distance") <= stride).withColumnRenamed(
            "src", "via"
        )
        candidates = (
            frontier.select("src", F.col("dst").alias("via"))
            .join(extensions, "via")
            .filter(not_self_loop)
            .groupBy("src", "dst")
            .agg((F.min("distance") + depth).alias("distance"))
        )
        new_paths = materialize(
            candidates.join(known, ["src", "dst"], "left_anti"), "paths"
        )
        depth += stride
        known = known.unionByName(new_paths)
        frontier = new_paths.filter(F.col("distance") == depth)
    return known


def _affordable_stride(longest: DataFrame, known: DataFrame) -> int:
    """Return the number of hops to extend the longest paths by, or 0 if none can be extended.

    In a dense subgraph, long strides produce the same pairs repeatedly, at a cost that is cubic in
    the node count. To avoid this, the join size is computed from counts before the join runs.
    """
    dst_counts = longest.groupBy(F.col("dst").alias("src")).count()
    buckets = known.join(dst_counts, "src").groupBy(F.ceil(F.log2("distance")))
    costs = sorted(
        collect_bounded(
            buckets.agg(F.max("distance"), F.sum("count")), "distance bands"
        )
    )
    stride = joined_rows = 0
    for _, distance, row_count in costs:
        joined_rows += row_count
        if joined_rows > MAX_STRIDE_OVERHEAD * distance * costs[0][-1]:
            break
        stride = distance
    return stride


def longest_path_lengths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the length of the longest path ending at each ``node`` as ``steps``.

    ``steps`` is null for nodes that are on a cycle or reachable from one.
    """
    initial_results = nodes.select("node", F.lit(0).cast("long").alias("steps"))
    links = edges.select(
        F.col("dst").alias("node"),
        F.col("src").alias("via"),
        F.lit(1).cast("long").alias("steps"),
    )
    state = materialize(
        links.unionByName(initial_results, allowMissingColumns=True), "chains"
    )
    prev_unresolved_count = None
    while True:
        link_counts = _count_links(state)
        unresolved_count = link_counts.count()
        # Each iteration resolves at least one node unless all remaining ones are blocked by cycles.
        if unresolved_count in (0, prev_unresolved_count):
            break
        state = _follow_links(state, link_counts, F.max)
        prev_unresolved_count = unresolved_count
    resolved_steps = F.when(F.count("via") == 0, F.max("steps"))
    return state.groupBy("node").agg(resolved_steps.cast("int").alias("steps"))


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``target`` at least one hop from each ``node``, with its distance.

    Ties are broken by the lowest target. Nodes that reach no target are omitted.
    """
    target_lookup = targets.distinct().withColumn("dst", F.col("target"))
    one_hop = join_lookup(edges, target_lookup, ["dst"], "left").select(
        F.col("src").alias("node"),
        F.when(F.col("target").isNull(), F.col("dst")).alias("via"),
        F.lit(1).cast("long").alias("steps"),
        "target",
    )

    def select_results(df: DataFrame) -> DataFrame:
        return df.filter(F.col("target").isNotNull()).select("node", "target", "steps")

    state = materialize(_reduce_to_best(one_hop, F.min), "nearest")
    while True:
        prev_state = state
        state = _follow_links(state, _count_links(state), F.min)
        if select_results(state).subtract(select_results(prev_state)).isEmpty():
            return select_results(state).withColumn("steps", F.col("steps").cast("int"))


def _count_links(state: DataFrame) -> DataFrame:
    return materialize(
        state.filter(F.col("via").isNotNull()).groupBy("node").count(), "widths"
    )


def _follow_links(
    state: DataFrame, widths: DataFrame, best: Callable[[Column], Column]
) -> DataFrame:
    """Run one pointer-jumping iteration over ``node``, ``via``, ``steps`` and any payload columns.

    A row with a null ``via`` is the node's current result. Any other row is a link: the result of
    ``via`` plus ``steps`` is a candidate result for the node. Each link propagates that result
    and, if the link counts in ``widths`` are small enough, is replaced by the links of ``via``.
    """
    results = state.filter(F.col("via").isNull())
    links = state.filter(F.col("via").isNotNull())
    node_degree = F.col("own")
    via_degree = F.coalesce("ahead", F.lit(0))
    flagged = (
        links.join(widths.toDF("node", "own"), "node")
        .join(widths.toDF("via", "ahead"), "via", "left")
        .withColumn(
            "bypass",
            (via_degree <= 1)
            | (F.greatest(node_degree, via_degree) <= MAX_LINKS_TO_BYPASS),
        )
    )
    # ``bypass`` is part of the join key, so a retained link is never joined to a hub's links.
    next_hops = state.withColumn("bypass", F.lit(True)).unionByName(
        results.withColumn("bypass", F.lit(False))
    )
    next_hops = next_hops.select(
        F.col("node").alias("via"), "bypass", F.struct("*").alias("next")
    )
    propagated = flagged.join(next_hops, ["via", "bypass"]).select(
        "node",
        F.least(F.col("steps") + F.col("next.steps"), F.lit(_INFINITE_DISTANCE)).alias(
            "steps"
        ),
        *(f"next.{name}" for name in state.columns if name not in ("node", "steps")),
    )
    retained = flagged.filter(~F.col("bypass")).select(*state.columns)
    return materialize(
        _reduce_to_best(results.unionByName(retained).unionByName(propagated), best),
        "links",
    )


def _reduce_to_best(state: DataFrame, best: Callable[[Column], Column]) -> DataFrame:
    value = F.struct(
        "steps", *(n for n in state.columns if n not in ("node", "via", "steps"))
    )
    reduced = state.groupBy("node", "via").agg(best(value).alias("value"))
    return reduced.select("node", "via", "value.*")
