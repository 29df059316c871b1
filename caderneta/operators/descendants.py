"""Exact aggregates over the descendants of each node in a directed graph.

The full transitive closure is quadratic in the length of a chain. To avoid it, the graph is split
into trees at its junctions: nodes with multiple parents, plus one node of each cycle that has no
such node. Subtree totals are propagated upward by pointer doubling. A node's reachable set is then
its own subtree plus the tree of every reachable junction, so only paths to junctions are enumerated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.operators.frames import union_all
from caderneta.operators.graphs import iter_ancestor_levels, find_roots
from caderneta.operators.joins import lookup_join
from caderneta.operators.junctions import (
    HUB_DEGREE,
    PATH_COLUMNS,
    find_reachable_trees,
    get_tree_totals,
)
from caderneta.operators.lineage import materialize
from caderneta.operators.meshes import (
    MESH_DEPTH,
    find_deep_mesh_bands,
    find_reachable_trees_in_bands,
)
from caderneta.operators.ordering import top_n_per_group
from caderneta.session import run_concurrently

AncestorLevels = list[tuple[int, DataFrame]]


def aggregate_descendants(
    edges: DataFrame,
    weights: DataFrame,
    hub_degree: int = HUB_DEGREE,
    mesh_depth: int = MESH_DEPTH,
) -> DataFrame:
    """Aggregate the descendants of each parent, given distinct ``(node, parent)`` edges.

    Returns ``node``, ``children``, ``descendants``, ``levels`` (the maximum shortest-path distance
    to a descendant) and the descendants' total ``weight`` from ``weights``. Each descendant counts
    once, and a node on a cycle is not its own descendant. ``hub_degree`` and ``mesh_depth`` only
    affect the execution plan.
    """
    (levels, cut_edges), nodes = run_concurrently(
        edges.sparkSession,
        lambda: _split_into_trees(edges),
        lambda: _init_subtree_totals(edges, weights),
    )
    # Each node gets a totals row (null junction), plus one row per junction that is a child of a node in its subtree.
    exit_edges = cut_edges.select(
        F.col("parent").alias("node"),
        F.col("node").alias("junction"),
        _lit_one().alias("distance"),
    )
    propagated = materialize(
        _propagate_to_ancestors(union_all(nodes, exit_edges), levels)
    )
    subtrees = _with_roots(
        propagated.filter(F.isnull("junction")).drop("junction", "distance"), levels
    )
    reachable = _find_downstream_trees(
        propagated.select(*PATH_COLUMNS).dropna(), subtrees, hub_degree, mesh_depth
    )
    downstream = materialize(_aggregate_downstream_trees(reachable, subtrees))

    def compute_total(measure: str) -> Column:
        # Avoid double counting: if a node reaches its own root, the downstream total already includes its subtree.
        return F.zeroifnull(f"far_{measure}") + F.when(
            F.isnull("to_own_root"), F.col(measure)
        ).otherwise(0)

    return (
        subtrees.filter(F.col("children") > 0)
        .join(downstream, "node", "left")
        .join(
            _max_depth_outside_subtree(
                downstream.filter(F.isnotnull("to_own_root")), subtrees
            ),
            "node",
            "left",
        )
        .select(
            "node",
            "children",
            (compute_total("size") - 1).alias("descendants"),
            F.greatest(
                "height", "far_levels", F.col("to_own_root") + F.col("depth_beside")
            ).alias("levels"),
            (compute_total("weight") - F.col("own_weight")).alias("weight"),
        )
    )


def _lit_one() -> Column:
    return F.lit(1).cast("long")


def _split_into_trees(edges: DataFrame) -> tuple[AncestorLevels, DataFrame]:
    """Split the graph at its junctions. Return the trees' ancestor levels and the cut edges into junctions."""
    parents = edges.groupBy("node").agg(
        F.min("parent").alias("parent"), F.count("*").alias("parents")
    )
    root_paths = find_roots(materialize(parents.filter(F.col("parents") == 1)))
    tree_edges = root_paths.filter(~F.col("opens_ring"))
    return list(iter_ancestor_levels(tree_edges)), lookup_join(
        edges, tree_edges.select("node"), ["node"], "left_anti"
    )


def _init_subtree_totals(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Initialise each node as a single-node subtree and count its ``children``."""
    return materialize(
        union_all(edges.unpivot([], ["node", "parent"], "end", "node"), weights)
        .groupBy("node")
        .agg(
            F.count("end").alias("ends"),
            F.count_if(F.col("end") == "parent").alias("children"),
            F.zeroifnull(F.max("weight")).alias("weight"),
        )
        .filter(F.col("ends") > 0)
        .drop("ends")
        .withColumns(
            {
                "own_weight": F.col("weight"),
                "size": _lit_one(),
                "height": F.lit(0).cast("long"),
            }
        )
    )


def _propagate_to_ancestors(df: DataFrame, levels: AncestorLevels) -> DataFrame:
    """Roll up subtree totals and junction distances by pointer doubling.

    Each step merges a copy of every row into the ancestor ``span`` hops up, doubling the depth covered.
    """
    hops = F.col("lift")
    target_node = (
        F.when(hops == 0, F.col("node")).otherwise(F.col("ancestor")).alias("node")
    )
    agg_exprs = [
        *(
            F.max(F.when(hops == 0, F.col(name))).alias(name)
            for name in ("children", "own_weight")
        ),
        *(F.sum(name).alias(name) for name in ("size", "weight")),
        F.max(F.col("height") + hops).alias("height"),
        F.min(F.col("distance") + hops).alias("distance"),
    ]
    for span, ancestors in levels:
        hop_counts = F.when(F.isnull("ancestor"), F.lit([0])).otherwise(
            F.lit([0, span])
        )
        exploded = lookup_join(df, ancestors, ["node"], costly=True).withColumn(
            "lift", F.explode(hop_counts)
        )
        df = exploded.groupBy(target_node, "junction").agg(*agg_exprs)
    return df


def _with_roots(nodes: DataFrame, levels: AncestorLevels) -> DataFrame:
    """Add ``root`` and ``depth`` by binary lifting, from the longest jump to the shortest."""
    rooted_nodes = nodes.withColumns(
        {"root": F.col("node"), "depth": F.lit(0).cast("long")}
    )
    for span, ancestors in reversed(levels):
        hops = F.when(F.isnull("ancestor"), 0).otherwise(span)
        rooted_nodes = (
            lookup_join(
                rooted_nodes, ancestors.toDF("root", "ancestor"), ["root"], costly=True
            )
            .withColumns(
                {"root": F.coalesce("ancestor", "root"), "depth": F.col("depth") + hops}
            )
            .drop("ancestor")
        )
    return materialize(rooted_nodes)


def _find_downstream_trees(
    exit_paths: DataFrame, subtrees: DataFrame, hub_degree: int, mesh_depth: int
) -> DataFrame:
    """Find the trees reachable from each node.

    Deep meshes can be processed separately because they have no paths to or from the other junctions.
    """
    bands = find_deep_mesh_bands(exit_paths, mesh_depth)
    if bands is None:
        return find_reachable_trees(exit_paths, subtrees, hub_degree)
    shallow_paths = lookup_join(
        exit_paths, bands.toDF("junction", "band"), ["junction"], "left_anti"
    ).select(*PATH_COLUMNS)
    shallow_reachable, deep_reachable = run_concurrently(
        exit_paths.sparkSession,
        lambda: find_reachable_trees(materialize(shallow_paths), subtrees, hub_degree),
        lambda: find_reachable_trees_in_bands(
            exit_paths, bands, get_tree_totals(subtrees)
        ),
    )
    return union_all(shallow_reachable, deep_reachable)


def _aggregate_downstream_trees(reachable: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Compute each node's totals over its reachable trees, and the distance to its own root if reachable."""
    is_own_root = F.col("junction").eqNullSafe(F.col("root"))
    distance = F.col("distance")
    return (
        lookup_join(
            reachable, subtrees.select("node", "root"), ["node"], "inner", costly=True
        )
        .groupBy("node")
        .agg(
            F.sum("size").alias("far_size"),
            F.sum("weight").alias("far_weight"),
            F.max(F.when(~is_own_root, distance + F.col("height"))).alias("far_levels"),
            F.min(F.when(is_own_root, distance)).alias("to_own_root"),
        )
    )


def _max_depth_outside_subtree(
    cycle_nodes: DataFrame, subtrees: DataFrame
) -> DataFrame:
    """Return the maximum depth of each given node's tree, excluding its own subtree. Roots are omitted.

    The result is either the parent's depth or the deepest leaf of another subtree rooted at the node's
    depth, so only the top two heights per depth are needed.
    """
    level_keys = ["root", "depth"]
    depth = F.col("depth")
    peer_height = F.col("peer_height")
    height_counts = subtrees.groupBy(
        *level_keys, F.col("height").alias("peer_height")
    ).agg(F.count("*").alias("peers"))
    top_heights = top_n_per_group(
        height_counts, [peer_height.desc()], 2, within=level_keys
    )
    non_root_nodes = subtrees.filter(depth > 0).join(
        cycle_nodes.select("node"), "node", "left_semi"
    )
    is_other_subtree = (peer_height != F.col("height")) | (F.col("peers") > 1)
    return (
        lookup_join(non_root_nodes, top_heights, level_keys, "inner", costly=True)
        .groupBy("node")
        .agg(
            F.max(
                F.when(is_other_subtree, depth + peer_height).otherwise(depth - 1)
            ).alias("depth_beside")
        )
    )
