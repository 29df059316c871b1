"""Find the trees reachable from each node in a deep mesh of junctions, where enumerating pairs would be quadratic.

The mesh is split into topologically ordered bands, and pairs are enumerated only within a band.
Adjacent blocks of bands are then merged pairwise. What a node reaches in the later block depends only on
its frontier: its entry points into that block and their distances relative to the nearest one. Nodes with the
same frontier share its downstream totals. Each pair is counted in exactly one merge, and a merge keeps only
the paths that leave the block or start at its entry points, so paths per node scale with the mesh's width.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.operators.frames import union_all
from caderneta.operators.graphs import connected_components, find_roots
from caderneta.operators.joins import lookup_join
from caderneta.operators.junctions import (
    PATH_COLUMNS,
    transitive_closure,
    extend_paths,
    junction_degrees,
    shortest,
)
from caderneta.operators.lineage import materialize, materialize_measured
from caderneta.operators.ordering import running_total

# Minimum junction chain length of a deep mesh. In a shallower mesh, enumerating the pairs is cheaper.
MESH_DEPTH = 16


def find_deep_mesh_bands(
    exits: DataFrame, min_depth: int = MESH_DEPTH
) -> DataFrame | None:
    """Return the ``band`` of each junction (``node``) in a deep mesh, or None if there are no deep meshes.

    A mesh with a hub whose degree exceeds the mesh's depth is left to the hub algorithm.
    """
    junctions = materialize(junction_degrees(exits))
    depth = F.col("depth")
    edges = lookup_join(exits, junctions, ["node"], "left_semi").filter(
        F.col("node") != F.col("junction")
    )
    forest = _build_spanning_forest(edges)
    if forest.filter(depth >= min_depth).isEmpty():
        return None
    undirected_edges = edges.select(
        F.greatest("node", "junction").alias("node"),
        F.least("node", "junction").alias("other"),
    )
    mesh_nodes = materialize(
        junctions.join(forest, "node", "left")
        .join(connected_components(undirected_edges), "node", "left")
        .select(
            "node",
            "degree",
            F.coalesce("component", "node").alias("mesh"),
            F.zeroifnull(depth).alias("depth"),
        )
    )
    is_deep = F.max(depth) >= F.greatest(F.max("degree"), F.lit(min_depth))
    deep_meshes = materialize(
        mesh_nodes.groupBy("mesh").agg(is_deep.alias("deep")).filter("deep")
    )
    return _assign_bands(
        edges, materialize(lookup_join(mesh_nodes, deep_meshes, ["mesh"], "left_semi"))
    )


def _build_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the ``depth`` of each junction with an incoming edge, using its lowest-ID predecessor as its parent."""
    forest = find_roots(
        materialize(edges.groupBy("junction").agg(F.min("node")).toDF("node", "parent"))
    )
    if not forest.filter("opens_ring").isEmpty():
        forest = find_roots(forest.filter(~F.col("opens_ring")))
    return forest.select("node", "depth")


def _assign_bands(edges: DataFrame, mesh_nodes: DataFrame) -> DataFrame:
    """Assign one band per mesh and depth, merging all depths spanned by a back edge into a single band."""
    order = ["mesh", "depth"]
    depth = F.col("depth")
    target_depth = F.col("target_depth")
    targets = mesh_nodes.select(
        F.col("node").alias("junction"), depth.alias("target_depth")
    )
    back_edges = lookup_join(
        lookup_join(edges, mesh_nodes, ["node"], "inner"), targets, ["junction"]
    ).filter(target_depth < depth)
    delta_specs = [
        (mesh_nodes, depth, 0),
        (back_edges, target_depth + 1, 1),
        (back_edges, depth + 1, -1),
    ]
    deltas = union_all(
        *(
            df.select("mesh", at_depth, F.lit(delta)).toDF(*order, "ties")
            for df, at_depth, delta in delta_specs
        )
    )
    back_edge_counts = running_total(
        deltas.groupBy(*order).agg(F.sum("ties").alias("ties")), order, "ties"
    )
    boundaries = back_edge_counts.select(
        *order, (F.col("running_total") == 0).cast("int").alias("cut")
    )
    bands = running_total(boundaries, order, "cut").select(
        *order, F.col("running_total").cast("long").alias("band")
    )
    return materialize(
        lookup_join(mesh_nodes, bands, order, "inner").select("node", "band")
    )


def find_reachable_trees_in_bands(
    exits: DataFrame, bands: DataFrame, trees: DataFrame
) -> DataFrame:
    """Like ``junctions.find_reachable_trees``, for the junctions in ``bands``. Trees in other bands are aggregated."""
    edges = materialize(_with_band_positions(exits, bands))
    same_band = F.col("node.band") == F.col("junction.band")
    in_band_paths = transitive_closure(edges.filter(same_band))
    cross_band_edges = edges.filter(~same_band)
    self_loops = edges.select("junction", "junction", F.lit(0)).toDF(*PATH_COLUMNS)
    paths = materialize(
        shortest(
            self_loops,
            in_band_paths,
            cross_band_edges,
            extend_paths(in_band_paths, cross_band_edges),
        )
    )
    cross_block, in_block = (
        union_all(*levels) for levels in zip(*_merge_blocks(paths))
    )
    in_band_trees = lookup_join(
        _to_id_paths(in_band_paths), trees, ["junction"], "inner"
    )
    return union_all(
        in_band_trees, _aggregate_by_frontier(cross_block, in_block, trees)
    )


def _with_band_positions(exits: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the exits into the bands, with each endpoint's ``id``, ``band`` and earliest source band (``entered``).

    A node that is not a junction is assigned to the earliest band it has an edge into.
    """
    edges = materialize(
        lookup_join(exits, bands.toDF("junction", "band"), ["junction"], "inner")
    )
    node_bands = materialize(
        union_all(bands, edges).groupBy("node").agg(F.min("band").alias("band"))
    )
    source_bands = lookup_join(
        edges.drop("band"), node_bands, ["node"], "inner"
    ).select(F.col("junction").alias("node"), "band")
    position = F.struct(
        F.col("node").alias("id"),
        F.max("band").alias("band"),
        F.min("band").alias("entered"),
    )
    positions = materialize(
        union_all(node_bands, source_bands).groupBy("node").agg(position.alias("place"))
    )
    for endpoint in ("node", "junction"):
        edges = (
            lookup_join(edges, positions.toDF(endpoint, "place"), [endpoint], "inner")
            .withColumn(endpoint, F.col("place"))
            .drop("place")
        )
    return edges.select(*PATH_COLUMNS)


def _to_id_paths(paths: DataFrame) -> DataFrame:
    return paths.select("node.id", "junction.id", "distance").toDF(*PATH_COLUMNS)


def _merge_blocks(paths: DataFrame) -> Iterator[list[DataFrame]]:
    """For each merge ``level``, yield the paths from a block into its sibling and the paths within a block."""
    for level in count():
        source_block, target_block = (
            F.shiftright(band, level) for band in ("node.band", "junction.band")
        )
        in_block, outgoing = paths.filter(source_block == target_block), paths.filter(
            source_block < target_block
        )
        cross_block = outgoing.filter(
            F.shiftright(source_block, 1) == F.shiftright(target_block, 1)
        )
        yield [
            _to_id_paths(df).withColumn("level", F.lit(level))
            for df in (cross_block, in_block)
        ]
        is_needed = F.shiftright("node.entered", level + 1) < F.shiftright(
            target_block, 1
        )
        merged = shortest(
            paths.filter(is_needed),
            extend_paths(cross_block, outgoing),
            extend_paths(cross_block.filter(is_needed), in_block),
        )
        paths, path_count = materialize_measured(merged, F.count("*"))
        if not path_count:
            return


def _aggregate_by_frontier(
    cross_block: DataFrame, in_block: DataFrame, trees: DataFrame
) -> DataFrame:
    """Return tree totals per node and merge level. Frontiers are identified by a 128-bit hash to avoid wide rows."""
    keys = ["level", "node"]
    distance = F.col("distance")
    offsets = materialize(
        cross_block.groupBy(*keys).agg(F.min(distance).alias("offset"))
    )
    relative_paths = materialize(
        lookup_join(cross_block, offsets, keys, "inner").withColumn(
            "lag", distance - F.col("offset")
        )
    )
    frontier_hash = F.array(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "level", "junction", "lag"))
            for seed in range(2)
        )
    )
    frontiers = materialize(
        relative_paths.groupBy(*keys, "offset").agg(frontier_hash.alias("front"))
    )
    entry_points = lookup_join(relative_paths, frontiers, keys, "inner").select(
        "front", "level", F.col("junction").alias("node"), "lag"
    )
    downstream = (
        lookup_join(in_block, materialize(entry_points.distinct()), keys, "inner")
        .groupBy("front", "junction")
        .agg(F.min(F.col("lag") + distance).alias("distance"))
    )
    sums = [F.sum(name).alias(name) for name in ("size", "weight")]
    height = F.max(distance + F.col("height"))
    reachable_trees = lookup_join(downstream, trees, ["junction"], "inner", costly=True)
    totals = materialize(
        reachable_trees.groupBy("front").agg(*sums, height.alias("height"))
    )
    return (
        lookup_join(frontiers, totals, ["front"], "inner")
        .drop("front", "level")
        .withColumnRenamed("offset", "distance")
    )
