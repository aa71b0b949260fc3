"""Test graph algorithms against brute-force results on worst-case graphs for naive iteration."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerloom.plans import graphs, page_rank
from ledgerloom.plans.frames import create_literal_df
from tests.comparison import assert_same_rows, get_partition_sizes

EDGE_SCHEMA = "source bigint, target bigint"


def path(start, length):
    return [(node, node + 1) for node in range(start, start + length)]


def build_cycle_edges(start, length):
    return [*path(start, length - 1), (start + length - 1, start)]


def generate_random_edges(start, num_nodes, edges):
    rng = random.Random(start)
    return [
        (start + rng.randrange(num_nodes), start + rng.randrange(num_nodes))
        for _ in range(edges)
    ]


def compute_distances(start_nodes, edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, hops = {}, set(start_nodes), 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            target for node in frontier for target in adjacency[node]
        } - distances.keys()
        hops += 1
    return distances


def test_connected_components_on_long_paths_stars_and_random_graphs(spark):
    star_edges = [(5000, leaf) for leaf in range(5001, 7000)]
    edges = [
        *path(0, 1000),
        *star_edges,
        *build_cycle_edges(8000, 3),
        *generate_random_edges(9000, 400, 250),
        (9999, 9999),
    ]
    components_df = graphs.connected_components(
        create_literal_df(spark, edges, EDGE_SCHEMA)
    )
    nodes_by_component = defaultdict(list)
    for node, component in components_df.collect():
        nodes_by_component[component].append(node)

    undirected_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    assert sorted(sum(nodes_by_component.values(), [])) == sorted(
        {node for node, _ in undirected_edges}
    )
    for component, nodes in nodes_by_component.items():
        assert set(nodes) == set(compute_distances([component], undirected_edges))


def test_shortest_hops_traverses_long_chains_in_few_passes(spark, monkeypatch):
    cross_edges = [
        (100, 130),
        (40, 2000),
        (2090, 300),
        (600, 20),
        (700, 3000),
        (2, 4000),
    ]
    edges = [
        *path(0, 700),
        *path(2000, 90),
        *build_cycle_edges(3000, 150),
        *generate_random_edges(4000, 60, 150),
        *cross_edges,
    ]
    edges += [*path(9000, 5), (5, 5), (0, 1)]
    unroll_calls, unroll = [], graphs.unroll
    monkeypatch.setattr(
        graphs, "unroll", lambda *args: unroll_calls.append(args) or unroll(*args)
    )
    start_nodes_df = create_literal_df(spark, [[0], [0], [7777]], "node bigint")
    hops_df = graphs.shortest_hops(
        start_nodes_df, create_literal_df(spark, edges, EDGE_SCHEMA)
    )
    assert_same_rows(hops_df, compute_distances([0, 7777], edges).items())
    assert len(unroll_calls) < 12


def test_shortest_hops_traverses_branching_chains_in_few_passes(spark, monkeypatch):
    edges = path(0, 1000)
    for node in range(1000):
        branch_node = (10_000 + 10 * node) * (-1) ** node
        edges += [
            (node, branch_node),
            *(path(branch_node, 4) if node < 500 else [(-branch_node, node)]),
        ]
    edge_dfs, unroll = [], graphs.unroll
    monkeypatch.setattr(
        graphs,
        "unroll",
        lambda *args: edge_dfs.append(args[1].args[0]) or unroll(*args),
    )
    start_nodes_df = create_literal_df(spark, [[0]], "node bigint")
    hops_df = graphs.shortest_hops(
        start_nodes_df, create_literal_df(spark, edges, EDGE_SCHEMA)
    )
    assert_same_rows(hops_df, compute_distances([0], edges).items())
    assert len(edge_dfs) < 10 and len(set(edge_dfs)) == 2


def test_shortest_hops_prunes_traversed_edges_in_deep_searches(spark, monkeypatch):
    monkeypatch.setattr(graphs, "PASSES_BEFORE_SHORTCUTS", 1)
    edges = [*path(0, 12), (12, 3), *((0, leaf) for leaf in range(100, 1100))]
    edge_counts, unroll = [], graphs.unroll

    def unroll_spy(frontier, step_fn, num_steps):
        edge_counts.append(step_fn.args[0].count())
        return unroll(frontier, step_fn, num_steps)

    monkeypatch.setattr(graphs, "unroll", unroll_spy)
    start_nodes_df = create_literal_df(spark, [[0]], "node bigint")
    hops_df = graphs.shortest_hops(
        start_nodes_df, create_literal_df(spark, edges, EDGE_SCHEMA)
    )
    assert_same_rows(hops_df, compute_distances([0], edges).items())
    assert edge_counts[0] == len(edges) and max(edge_counts[1:]) < 50


def test_split_hubs_spreads_hub_edges_across_partitions(large_scale, monkeypatch):
    monkeypatch.setattr(graphs, "MIN_HUB_EDGES", 100)
    large_scale.conf.set("spark.sql.adaptive.enabled", "false")
    large_scale.conf.set("spark.sql.shuffle.partitions", "16")
    edges_df = large_scale.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS source", "id AS target"
    )
    partition_sizes = get_partition_sizes(
        graphs.split_hubs(edges_df)(large_scale.range(30_000).toDF("node"))
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 7


def test_build_full_chains_reaches_chain_ends_and_excludes_cycles(spark):
    chain_lengths = {0: 1, 10: 2, 20: 3, 30: 8, 100: 130}
    edges = [
        edge for start, length in chain_lengths.items() for edge in path(start, length)
    ]
    edges += [*build_cycle_edges(500, 5), (600, 600)]
    nodes = {node for edge in edges for node in edge} | {700}
    schema = f"{EDGE_SCHEMA}, total bigint"
    chains_df = graphs.build_full_chains(
        create_literal_df(spark, [(node, node, node) for node in nodes], schema),
        create_literal_df(
            spark, [(source, target, target) for source, target in edges], schema
        ),
    )
    expected = [
        (start, start + length, sum(range(start, start + length + 1)))
        for start, length in chain_lengths.items()
    ]
    assert_same_rows(chains_df, [*expected, (700, 700, 700)])


def compute_reference_page_rank(groups, iterations, damping):
    edges = {
        (a, b)
        for senders, receivers in groups
        for a in senders
        for b in receivers
        if a != b
    }
    out_degrees, in_degrees = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    nodes = out_degrees.keys() | in_degrees.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - out_degrees.keys())
        previous_scores, scores = scores, dict.fromkeys(
            nodes, (1 - damping * (1 - dangling_mass)) / len(nodes)
        )
        for a, b in edges:
            scores[b] += damping * previous_scores[a] / out_degrees[a]
    return [(node, scores[node], in_degrees[node], out_degrees[node]) for node in nodes]


def layers_of(spark, groups):
    senders, receivers = (
        [(key, node) for key, group in enumerate(groups) for node in group[side]]
        for side in (0, 1)
    )
    return page_rank.build_link_layers(
        create_literal_df(spark, senders, "key int, source bigint"),
        create_literal_df(spark, receivers, "key int, target bigint"),
        "key",
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_reference_implementation(spark, monkeypatch, iterations):
    monkeypatch.setattr(graphs, "STEPS_PER_PLAN", 4)
    groups = [
        ([a], [b])
        for a, b in [
            *generate_random_edges(0, 30, 80),
            *path(29, 3),
            *path(29, 3),
            (50, 0),
        ]
    ]
    groups += [([1, 2, 3], [3, 4, 60]), ([70], [70])]
    ranks_df = page_rank.page_rank(layers_of(spark, groups), iterations, damping=0.8)
    assert_same_rows(
        ranks_df, compute_reference_page_rank(groups, iterations, damping=0.8)
    )


def test_page_rank_is_exact_for_large_groups_without_pairwise_expansion(spark):
    groups = [(range(0, 600), range(400, 1000)), (range(595, 800), range(700, 1100))]
    groups += [([a], [b]) for a, b in generate_random_edges(0, 1200, 900)]
    layers = layers_of(spark, groups)
    assert sum(edges_df.count() for edges_df in layers) < 5_000
    ranks_df = page_rank.page_rank(layers, iterations=3, damping=0.85)
    assert_same_rows(
        ranks_df, compute_reference_page_rank(groups, iterations=3, damping=0.85)
    )


def test_edge_count_is_linear_for_large_groups_with_identical_senders(spark):
    groups = [
        (range(300), range(300, 700)),
        (range(300), range(150, 450)),
        ([1, 2], [160, 900]),
    ]
    layers = layers_of(spark, groups)
    assert sum(edges_df.count() for edges_df in layers) < 1_500
    ranks_df = page_rank.page_rank(layers, iterations=2, damping=0.85)
    assert_same_rows(
        ranks_df, compute_reference_page_rank(groups, iterations=2, damping=0.85)
    )
