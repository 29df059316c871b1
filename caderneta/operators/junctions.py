"""Find the trees reachable from each node in a graph that has been split into trees at its junctions.

Normally all reachable (node, junction) pairs are enumerated. A hub, such as a shared phone with thousands
of incoming and outgoing referrals, would make the pair count quadratic. Enumeration therefore stops at
hubs, and downstream results are computed once for all nodes that share the same route into the hubs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caderneta.operators.frames import union_all
from caderneta.operators.graphs import shortest_paths
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize, materialize_measured

# Minimum degree (in plus out) of a hub. Any other junction adds at most 2,500 enumerated pairs.
HUB_DEGREE = 100

PATH_COLUMNS = ("node", "junction", "distance")
_SUM_COLUMNS = ("size", "weight")


def find_reachable_trees(
    exits: DataFrame, subtrees: DataFrame, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return the shortest ``distance`` and tree ``size``, ``weight`` and ``height`` per node and reachable ``junction``.

    ``exits`` holds the paths from each node to the junctions directly below its subtree. A row with
    a null junction may aggregate many trees downstream of hubs, but never includes the node's own tree.
    """
    trees = get_tree_totals(subtrees)
    is_hub = F.col("degree") >= hub_degree
    junctions, has_hubs = materialize_measured(
        junction_degrees(exits), F.bool_or(is_hub)
    )
    non_hub_edges = lookup_join(
        exits, junctions.filter(~is_hub).select("node"), ["node"], "left_semi"
    )
    paths = shortest(exits, extend_paths(exits, transitive_closure(non_hub_edges)))
    if not has_hubs:
        return lookup_join(paths, trees, ["junction"], "inner", costly=True)

    paths = materialize(paths)
    hubs = materialize(junctions.filter(is_hub).select("node"))
    routes = materialize(_build_hub_routes(paths, hubs))
    downstream = materialize(
        lookup_join(
            _compute_route_distances(paths, routes, hubs),
            trees,
            ["junction"],
            "inner",
            costly=True,
        )
    )
    own_roots = subtrees.join(routes, "node", "left_semi").select(
        "node", F.col("root").alias("junction")
    )
    best_paths = _with_hub_distances(shortest(paths, own_roots), routes, downstream)
    return union_all(
        lookup_join(
            best_paths.select(*PATH_COLUMNS).dropna(), trees, ["junction"], "inner"
        ),
        _aggregate_remaining_trees(
            best_paths.filter(F.isnotnull("shared")).select(
                "node", "route", "shared.*"
            ),
            routes,
            downstream,
        ),
    )


def get_tree_totals(subtrees: DataFrame) -> DataFrame:
    """Return the ``size``, ``weight`` and ``height`` of the tree rooted at each ``junction``."""
    return subtrees.filter(F.col("depth") == 0).select(
        F.col("node").alias("junction"), "size", "weight", "height"
    )


def junction_degrees(exits: DataFrame) -> DataFrame:
    """Return each junction (``node``) with its in-degree plus out-degree as ``degree``."""
    return (
        exits.unpivot([], ["node", "junction"], "end", "node")
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("end") == "junction").alias("is_junction"),
        )
        .filter("is_junction")
        .drop("is_junction")
    )


def transitive_closure(paths: DataFrame) -> DataFrame:
    """Return the shortest distance for every pair connected by a chain of one or more paths."""
    edges = paths.select(*PATH_COLUMNS).toDF("source", "target", "distance")
    return shortest_paths(materialize(edges)).toDF(*PATH_COLUMNS)


def extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with each of the ``next_paths`` that start at its junction."""
    joined = lookup_join(
        paths, next_paths.toDF("junction", "target", "further"), ["junction"], "inner"
    )
    return joined.select("node", "target", F.col("distance") + F.col("further")).toDF(
        *PATH_COLUMNS
    )


def shortest(*paths: DataFrame) -> DataFrame:
    """Union the paths and keep the minimum distance for each (node, junction) pair."""
    return (
        union_all(*paths)
        .groupBy("node", "junction")
        .agg(F.min("distance").alias("distance"))
    )


def _filter_by_hubs(paths: DataFrame, endpoint: str, hubs: DataFrame) -> DataFrame:
    return lookup_join(paths, hubs.toDF(endpoint), [endpoint], "left_semi").select(
        *paths.columns
    )


def _build_hub_routes(paths: DataFrame, hubs: DataFrame) -> DataFrame:
    """For each node that reaches hubs, return the distance to the nearest (``offset``) and relative distances (``route``)."""
    hub_distances = F.sort_array(F.collect_list(F.struct("junction", "distance")))
    paths_by_node = _filter_by_hubs(paths, "junction", hubs).groupBy("node")
    return paths_by_node.agg(
        F.min("distance").alias("offset"), hub_distances.alias("route")
    ).withColumn(
        "route",
        F.transform(
            "route",
            lambda hub: hub.withField("distance", hub["distance"] - F.col("offset")),
        ),
    )


def _compute_route_distances(
    paths: DataFrame, routes: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Return the shortest ``distance`` from each distinct ``route`` to each ``junction`` downstream of its hubs."""
    from_hubs = _filter_by_hubs(paths, "node", hubs)
    entry_paths = (
        routes.select("route")
        .distinct()
        .select(F.col("route").alias("node"), F.inline("route"))
    )
    to_hubs = shortest(
        entry_paths,
        extend_paths(
            entry_paths,
            transitive_closure(_filter_by_hubs(from_hubs, "junction", hubs)),
        ),
    )
    return (
        lookup_join(
            from_hubs,
            materialize(to_hubs.toDF("route", "node", "to_hub")),
            ["node"],
            "inner",
        )
        .groupBy("route", "junction")
        .agg(F.min(F.col("to_hub") + F.col("distance")).alias("distance"))
    )


def _with_hub_distances(
    paths: DataFrame, routes: DataFrame, downstream: DataFrame
) -> DataFrame:
    """Update each path's distance if going through a hub is shorter. ``shared`` holds the hub path, if any."""
    hub_paths = downstream.select(
        "route",
        "junction",
        F.struct("distance", "size", "weight", "height").alias("shared"),
    )
    with_routes = lookup_join(paths, routes, ["node"], costly=True)
    joined = lookup_join(with_routes, hub_paths, ["route", "junction"], costly=True)
    return materialize(
        joined.withColumn(
            "distance", F.least("distance", F.col("offset") + F.col("shared.distance"))
        )
    )


def _aggregate_remaining_trees(
    counted: DataFrame, routes: DataFrame, downstream: DataFrame
) -> DataFrame:
    """Aggregate the trees downstream of each node's hubs into one row, excluding those already ``counted``.

    Sizes and weights are subtracted. For the height, trees are grouped by maximum depth: in descending order,
    the deepest group that a node has not fully counted either comes first or follows a fully counted one.
    """
    max_depth = (F.col("distance") + F.col("height")).alias("height")
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    tree_count = F.count("*").alias("trees")
    depth_groups = downstream.groupBy("route", max_depth).agg(tree_count, *sums)
    route_totals = depth_groups.groupBy("route").agg(
        F.max("height").alias("height"), *sums
    )
    next_height = F.lead("height").over(
        Window.partitionBy("route").orderBy(F.desc("height"))
    )
    group_sizes = depth_groups.select(
        "route",
        "height",
        F.col("trees").alias("available"),
        next_height.alias("following"),
    )

    counted_groups = counted.groupBy("node", "route", max_depth).agg(tree_count, *sums)
    counted_groups = lookup_join(
        counted_groups, group_sizes, ["route", "height"], costly=True
    )
    is_fully_counted = F.col("trees") == F.col("available")
    return (
        union_all(
            lookup_join(routes, route_totals, ["route"], "inner").drop("route"),
            counted_groups.select(
                "node",
                "height",
                is_fully_counted.alias("used_up"),
                *(F.negate(name).alias(name) for name in _SUM_COLUMNS),
            ),
            counted_groups.filter(is_fully_counted).select(
                "node", F.col("following").alias("height")
            ),
        )
        .groupBy("node", "height")
        .agg(
            F.max("offset").alias("offset"),
            F.count_if("used_up").alias("used_up"),
            *sums,
        )
        .groupBy("node")
        .agg(
            F.max("offset").alias("distance"),
            F.max(F.when(F.col("used_up") == 0, F.col("height"))).alias("height"),
            *sums,
        )
    )
