"""Test the graph operators against Python reference implementations on chains, cycles, hubs and shortcut edges."""

from collections import Counter, defaultdict
from math import log2
from random import Random
from unittest.mock import patch

from pyarrow.dataset import dataset

from caderneta.operators import graphs, junctions, lineage
from caderneta.operators.descendants import aggregate_descendants
from caderneta.operators.lineage import materialize
from tests.support import assert_same_rows, create_dataframe, rows


def generate_mixed_graph(seed: int, extra_edges: int) -> set[tuple[int, int]]:
    """Return the ``(node, parent)`` edges of many small random graphs, a long chain, a simple cycle and a hub."""
    rng, edges = Random(seed), set()
    for base in range(0, 480, 12):
        nodes = range(base, base + 12)
        edges |= {(node, rng.choice(nodes)) for node in nodes if rng.random() < 0.9}
        edges |= {
            tuple(rng.sample(nodes, 2)) for _ in range(rng.randint(0, extra_edges))
        }
    chain = rng.sample(range(500, 540), 40)
    edges |= set(zip(chain[:22], chain[1:22])) | set(
        zip(chain[22:], [*chain[23:], chain[22]])
    )
    return {
        edge
        for edge in edges | {(node, 600) for node in range(601, 850)}
        if edge[0] != edge[1]
    }


def compute_distances(start: int, neighbours: dict[int, set[int]]) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_find_roots_computes_depths_and_detects_cycles(either_spark):
    parents = dict(generate_mixed_graph(1, extra_edges=0))
    expected = []
    for node, parent in parents.items():
        path = [parent]
        while path[-1] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        root_and_depth = (None, None) if path[-1] in parents else (path[-1], len(path))
        expected.append((node, parent, *root_and_depth, min(path) == node))
    assert_same_rows(
        rows(
            graphs.find_roots(
                create_dataframe(either_spark, "node int, parent int", parents.items())
            )
        ),
        expected,
    )


def test_find_roots_converges_in_few_iterations_on_long_chain(spark):
    chain_df = spark.range(1, 5000).selectExpr("id AS node", "id - 1 AS parent")
    with patch.object(
        graphs, "materialize_measured", wraps=graphs.materialize_measured
    ) as materialize_spy:
        assert (
            graphs.find_roots(chain_df).filter("root = 0 AND depth = node").count()
            == 4999
        )
    assert materialize_spy.call_count <= 8


def assert_totals_match_reference(
    spark, edges: set[tuple[int, int]], **options
) -> None:
    weights = {node: node % 17 - 3 for node in range(0, 900, 2)}
    children = defaultdict(set)
    expected = []
    for node, parent in edges:
        children[parent].add(node)
    for node in list(children):
        distances = compute_distances(node, children)
        weight = sum(
            weights.get(descendant, 0) for descendant in distances if descendant != node
        )
        expected.append(
            (
                node,
                len(children[node]),
                len(distances) - 1,
                max(distances.values()),
                weight,
            )
        )
    input_dfs = create_dataframe(
        spark, "node int, parent int", edges
    ), create_dataframe(spark, "node int, weight long", weights.items())
    assert_same_rows(rows(aggregate_descendants(*input_dfs, **options)), expected)


def test_descendant_totals_match_bfs_from_every_node(spark):
    assert_totals_match_reference(spark, generate_mixed_graph(2, extra_edges=4))


def test_descendant_totals_are_exact_with_hubs(either_spark):
    rng = Random(5)
    edges = generate_mixed_graph(5, extra_edges=5)
    for hub in (900, 901, 902):
        edges |= {(hub, node) for node in rng.sample(range(120), 6)}
        edges |= {(node, hub) for node in rng.sample(range(60, 180), 6)}
    assert_totals_match_reference(either_spark, edges, hub_degree=3)


def test_many_hubs_do_not_cause_row_explosion(spark):
    edges, row_counts = set(), []
    for hub in range(0, 10_000, 100):
        edges |= {(hub, hub + n) for n in range(1, 21)}
        edges |= {
            (hub + n, parent) for n in range(21, 41) for parent in (hub, hub + n + 20)
        }

    def materialize_and_count(df):
        df = materialize(df)
        row_counts.append(df.count())
        return df

    with patch.object(junctions, "materialize", materialize_and_count):
        assert_totals_match_reference(spark, edges, hub_degree=30)
    assert max(row_counts) <= 2 * len(edges)


def build_ladder_graph(nodes: list[int]) -> set[tuple[int, int]]:
    """Return ``(node, parent)`` edges linking each node to the two preceding nodes."""
    return set(zip(nodes[1:], nodes)) | set(zip(nodes[2:], nodes))


def test_deep_mesh_materializes_logarithmic_rows_per_node(spark):
    written_paths = []
    original_scratch_path = lineage.scratch_path

    def record_scratch_path(session, label):
        path = original_scratch_path(session, label)
        written_paths.append(path)
        return path

    with patch.object(lineage, "scratch_path", record_scratch_path):
        shuffled_nodes = Random(6).sample(range(500, 1000), 500)
        assert_totals_match_reference(
            spark,
            build_ladder_graph(list(range(500))) | build_ladder_graph(shuffled_nodes),
        )
    assert max(dataset(path).count_rows() for path in written_paths) <= 1000 * log2(
        1000
    )


def test_deep_mesh_totals_are_exact_with_cycles_shortcuts_and_side_branches(spark):
    rng = Random(7)
    edges = generate_mixed_graph(7, extra_edges=6)
    for base in range(1000, 2000, 100):
        nodes = rng.sample(range(base, base + 100), 60)
        for i in range(4, 60):
            edges |= {
                (nodes[i], parent) for parent in rng.choices(nodes[i - 4 : i], k=3)
            }
        edges |= {(nodes[i], nodes[i + 2]) for i in rng.sample(range(58), 3)}
        edges |= {
            (nodes[50], nodes[10]),
            (nodes[30], 501),
            (rng.randrange(480), nodes[20]),
        }
    assert_totals_match_reference(
        spark, edges | build_ladder_graph([*range(850, 890), 850, 851]), mesh_depth=2
    )


def test_connected_components_are_labelled_by_min_node_id(either_spark):
    edges = {(max(edge), min(edge)) for edge in generate_mixed_graph(3, extra_edges=1)}
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    component_ids = {
        node: min(compute_distances(node, neighbours)) for node in neighbours
    }
    components_df = graphs.connected_components(
        create_dataframe(either_spark, "node int, other int", edges)
    )
    assert_same_rows(
        rows(components_df),
        [pair for pair in component_ids.items() if pair[0] != pair[1]],
    )


def test_page_rank_matches_reference_power_iteration(either_spark):
    edges = generate_mixed_graph(4, extra_edges=3)
    nodes = {node for edge in edges for node in edge}
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(12):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    ranks_df = graphs.page_rank(
        create_dataframe(either_spark, "source int, target int", edges), 12, 0.85
    )
    assert_same_rows(
        rows(ranks_df), [(node, in_degree[node], scores[node]) for node in nodes]
    )
