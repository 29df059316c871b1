"""Join-based graph algorithms. Traversing a chain takes a number of iterations logarithmic in its length.

Each step is checkpointed to the scratch directory, so losing an executor recomputes at most one step.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.functions.columns import number_array
from caderneta.operators.frames import union_all
from caderneta.operators.joins import (
    can_broadcast,
    estimate_salt_buckets,
    lookup_join,
    salted_join,
)
from caderneta.operators.lineage import materialize, materialize_measured

# Extra hops against a broadcast table need no shuffle, so paths can grow 4x per iteration instead of 2x.
_BROADCAST_HOPS = 3

# Number of PageRank iterations between checkpoints.
_RANK_BLOCK_SIZE = 5


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping over ``(node, parent)`` edges, one per node.

    Returns each node's ``parent``, ``root`` and ``depth``. The last two are null if the path
    enters a cycle; ``opens_ring`` flags the smallest node of each cycle.
    """
    parent = F.col("parent")
    reached_root = F.col("ended")
    state = F.struct("lowest", reached_root)
    first_hop = {
        "top": parent,
        "depth": F.lit(1).cast("long"),
        "lowest": parent,
        "ended": F.lit(False),
    }
    paths = parents.select("node", "parent").withColumns(first_hop)
    should_continue = True
    while should_continue:
        ancestor_paths = paths.select(
            F.col("node").alias("open_top"), F.struct(*first_hop).alias("above")
        )
        paths = paths.withColumn("before", state)
        for _ in range(_BROADCAST_HOPS if can_broadcast(ancestor_paths) else 1):
            paths = _extend_paths(paths, ancestor_paths)
        # Each iteration resolves at least one remaining acyclic path. A cycle is covered once its minimum is stable.
        updated = paths.withColumn("changed", state != F.col("before")).drop("before")
        paths, should_continue = materialize_measured(
            updated, F.bool_or("changed") & F.bool_or(~reached_root)
        )
    return paths.select(
        "node",
        "parent",
        F.when(reached_root, F.col("top")).alias("root"),
        F.when(reached_root, F.col("depth")).alias("depth"),
        (F.col("lowest") == F.col("node")).alias("opens_ring"),
    )


def _extend_paths(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its furthest known ancestor (``top``)."""
    joined = lookup_join(
        paths.withColumn("open_top", F.when(~F.col("ended"), F.col("top"))),
        ancestor_paths,
        ["open_top"],
    )
    updates = {
        "top": F.coalesce("above.top", "top"),
        "depth": F.col("depth") + F.zeroifnull("above.depth"),
        "lowest": F.least("lowest", "above.lowest"),
        "ended": F.coalesce("above.ended", F.lit(True)),
    }
    return joined.withColumns(updates).select(*paths.columns)


def iter_ancestor_levels(parents: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the binary lifting tables of a forest as ``(span, ancestors)`` for spans 1, 2, 4, ...

    Each table maps a node to its ``ancestor`` exactly ``span`` hops up.
    """
    ancestors = parents.select("node", F.col("parent").alias("ancestor"))
    for level in count():
        yield 2**level, ancestors
        doubled = lookup_join(
            ancestors, ancestors.toDF("ancestor", "further"), ["ancestor"], "inner"
        ).select("node", "further")
        ancestors, row_count = materialize_measured(
            doubled.toDF("node", "ancestor"), F.count("*")
        )
        if not row_count:
            return


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest ``distance`` for every reachable ``(source, target)`` pair in a weighted graph.

    Each iteration extends only the paths at the current hop limit, then doubles the limit.
    """
    hops = F.col("hops")
    paths = edges.select(
        "source", "target", "distance", F.lit(1).cast("long").alias("hops")
    )
    max_hops, has_frontier = 1, True
    while has_frontier:
        suffixes = paths.select(
            F.col("source").alias("target"),
            F.struct("target", "distance", hops).alias("onward"),
        )
        extended_paths = lookup_join(
            paths.filter(hops == max_hops), suffixes, ["target"], "inner"
        ).select(
            "source",
            "onward.target",
            (F.col("distance") + F.col("onward.distance")).alias("distance"),
            (hops + F.col("onward.hops")).alias("hops"),
        )
        paths_by_pair = paths.unionByName(extended_paths).groupBy("source", "target")
        best = paths_by_pair.agg(F.min(F.struct("distance", hops)).alias("best"))
        max_hops *= 2
        paths, has_frontier = materialize_measured(
            best.select("source", "target", "best.*"), F.bool_or(hops == max_hops)
        )
    return paths.drop("hops")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected ``component``.

    Expects ``(node, other)`` edges with ``node > other``. The smallest node of each component is
    omitted from the result. Each iteration hooks every node to its smallest neighbour, contracts the
    resulting trees to their roots, and continues with the edges between different trees.
    """
    edges, edge_count = materialize_measured(edges, F.count("*"))
    labels = edges.toDF("node", "component").limit(0)
    while edge_count:
        parents = materialize(edges.groupBy("node").agg(F.min("other").alias("parent")))
        roots = find_roots(parents).select("node", "root")
        labels = _replace_with_roots(labels, roots, "component").unionByName(
            roots.toDF("node", "component")
        )
        contracted_edges = (
            _replace_with_roots(
                _replace_with_roots(edges, roots, "node"), roots, "other"
            )
            .filter(F.col("node") != F.col("other"))
            .select(
                F.greatest("node", "other").alias("node"),
                F.least("node", "other").alias("other"),
            )
        )
        edges, edge_count = materialize_measured(
            contracted_edges.distinct(), F.count("*")
        )
    return labels


def _replace_with_roots(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    joined = lookup_join(df, roots.toDF(node_col, "root"), [node_col], costly=True)
    return joined.withColumn(node_col, F.coalesce("root", node_col)).select(*df.columns)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over distinct ``(source, target)`` edges, returning ``node``, ``in_degree`` and ``score``.

    Each iteration gives every node the same base score (teleportation plus the mass of dangling
    nodes) and propagates the rest along the edges. The final score is therefore the sum, over k, of
    the base score from k iterations earlier times the node's ``flow`` from walks of length k. The
    flows need no global aggregation between iterations and involve fewer nodes with every step.
    """
    is_outgoing = F.col("end") == "source"
    degrees = (
        edges.unpivot([], ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            F.count_if(is_outgoing).alias("out_degree"),
            F.count_if(~is_outgoing).alias("in_degree"),
        )
    )
    nodes = materialize(degrees)
    weights = nodes.filter(F.col("out_degree") > 0).select(
        "node", (damping / F.col("out_degree")).alias("share")
    )
    weighted_edges = materialize(
        lookup_join(
            edges.withColumnRenamed("source", "node"), weights, ["node"], "inner"
        )
    )

    flows = _propagate_flows(nodes, weighted_edges, iterations)
    base_scores = _compute_base_scores(
        dict(flows.groupBy("length").sum("flow").collect()), iterations
    )
    score = F.sum(F.col("flow") * F.get(number_array(base_scores, "double"), "length"))
    flows_and_degrees = union_all(flows, nodes.select("node", "in_degree"))
    return flows_and_degrees.groupBy("node").agg(
        F.max("in_degree").alias("in_degree"), score.alias("score")
    )


def _propagate_flows(
    nodes: DataFrame, weighted_edges: DataFrame, iterations: int
) -> DataFrame:
    """Compute the ``flow`` into each node for each walk ``length``, starting with 1 at every node."""
    salt_buckets = estimate_salt_buckets(weighted_edges, ["node"])
    incoming_flow = F.sum(F.col("flow") * F.col("share")).alias("flow")
    flows = [nodes.select("node", F.lit(1.0).alias("flow"), F.lit(0).alias("length"))]
    for start in range(0, iterations, _RANK_BLOCK_SIZE):
        frontier = flows[-1].filter(F.col("length") == start)
        block_flows = []
        for length in range(start + 1, min(start + _RANK_BLOCK_SIZE, iterations) + 1):
            contributions = salted_join(
                weighted_edges, frontier, ["node"], salt_buckets, "inner"
            )
            frontier = contributions.groupBy(F.col("target").alias("node")).agg(
                incoming_flow
            )
            block_flows.append(frontier.withColumn("length", F.lit(length)))
        flows.append(materialize(union_all(*block_flows)))
    return union_all(*flows)


def _compute_base_scores(
    flow_by_length: dict[int, float], iterations: int
) -> list[float]:
    """Return each iteration's base score, latest first, derived from the constraint that scores sum to 1."""
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * flow_by_length.get(length, 0.0)
            for length, base in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1 - propagated_mass) / flow_by_length.get(0, 1.0))
    return base_scores
