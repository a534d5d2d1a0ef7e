"""Tests on topologies absent from the sample data: long paths, nested cycles, stars and cliques."""

import random
from itertools import combinations, pairwise

import pytest

from factweave.analytics.communities import entity_communities, triangle_counts
from factweave.analytics.components import connected_components, dependency_cycles
from factweave.analytics.pagerank import pagerank
from factweave.analytics.traversal import (
    dependency_levels,
    hierarchy_closure,
    hop_distances,
    match_relation_path,
)
from tests.support.brute_force import distances, power_iteration, successors
from tests.support.compare import collect_rows
from tests.support.graphs import frame, build_snapshot


def build_snapshot_from_edges(spark, edges, relation_type):
    """Build a snapshot from an edge list, using each entity's 1-based id as its name."""
    entities = {str(node): ("t", []) for node in range(1, max(map(max, edges)) + 1)}
    return build_snapshot(
        spark, entities, [(str(a), str(b), relation_type) for a, b in edges]
    )


def build_path_edges(first, last):
    return list(pairwise(range(first, last + 1)))


def test_each_long_path_forms_one_connected_component(spark):
    components_df = connected_components(
        build_snapshot_from_edges(
            spark, build_path_edges(1, 3000) + build_path_edges(3002, 3500), "next"
        )
    )
    sizes_df = components_df.select("component", "n_members").distinct()
    assert sorted(collect_rows(sizes_df)) == [(1, 3000), (3001, 1), (3002, 499)]


def test_dependency_cycles_match_brute_force_on_long_cycle_and_random_edges(spark):
    rng = random.Random(0)
    random_edges = {
        (node, node + rng.randint(-3, 3)) for node in [*range(204, 300)] * 2
    }
    edges = {*build_path_edges(1, 200), (200, 1), (100, 250), *random_edges}
    reachable = {
        node: distances(successors(edges), successors(edges)[node])
        for node in range(1, 303)
    }
    scc_by_node = {
        a: [b for b in reachable[a] if a in reachable[b]]
        for a in reachable
        if a in reachable[a]
    }
    cycles_df = dependency_cycles(build_snapshot_from_edges(spark, edges, "depends_on"))
    assert sorted(collect_rows(cycles_df)) == sorted(
        (str(a), min(scc), len(scc)) for a, scc in scc_by_node.items()
    )


def test_transitive_closure_of_cycle_includes_every_depth(spark):
    closure_df = hierarchy_closure(
        build_snapshot_from_edges(
            spark, [*build_path_edges(1, 40), (40, 1)], "belongs_to"
        )
    )
    nodes = range(1, 41)
    expected = [(str(a), str(b), (b - a) % 40) for a in nodes for b in nodes if a != b]
    assert sorted(collect_rows(closure_df)) == sorted(expected)


def test_dependency_levels_use_longest_path_and_block_nodes_that_reach_a_cycle(spark):
    edges = [
        *build_path_edges(1, 300),
        (1, 300),
        (1, 150),
        *build_path_edges(301, 420),
        (420, 419),
        (301, 1),
    ]
    levels_df = dependency_levels(build_snapshot_from_edges(spark, edges, "depends_on"))
    unblocked_rows = [(str(node), False, 300 - node) for node in range(1, 301)]
    assert sorted(collect_rows(levels_df)) == sorted(
        unblocked_rows + [(str(n), True, None) for n in range(301, 421)]
    )


def test_hop_distances_on_long_cycle_break_ties_by_smaller_predecessor(spark):
    snapshot = build_snapshot_from_edges(
        spark, [*build_path_edges(1, 600), (600, 1)], "next"
    )
    assert sorted(collect_rows(hop_distances(snapshot, "1"))) == sorted(
        [
            ("1", 0, None),
            *((str(node), node - 1, str(node - 1)) for node in range(2, 302)),
            *((str(node), 601 - node, str(node % 600 + 1)) for node in range(302, 601)),
        ]
    )
    assert hop_distances(snapshot, "nobody").isEmpty()


def test_multi_hop_paths_are_counted_without_enumeration(spark):
    snapshot = build_snapshot_from_edges(
        spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (4, 6), (5, 7), (6, 7)], "to"
    )
    assert collect_rows(match_relation_path(snapshot, ["to"] * 4)) == [
        ("1", "7", 4, "2")
    ]


def test_pagerank_is_unchanged_when_a_hub_is_sharded(large_scale_spark):
    edges = [*((0, leaf) for leaf in range(1, 12)), (1, 0), (2, 1)]
    links_df = frame(large_scale_spark, edges, "src bigint, dst bigint")
    scores_df = pagerank(
        links_df, large_scale_spark.range(13), steps=4, links_per_shard=2
    )
    expected = power_iteration(dict.fromkeys(range(13), 1 / 13), successors(edges), 4)
    assert dict(collect_rows(scores_df)) == pytest.approx(expected)


def test_triangle_counts_on_wheel_graph_with_high_degree_hub(spark):
    rim_nodes = range(2, 20_002)
    wheel_graph = build_snapshot_from_edges(
        spark, [*pairwise([*rim_nodes, 2]), *((1, node) for node in rim_nodes)], "knows"
    )
    counts_df = (
        triangle_counts(wheel_graph).select("n_neighbors", "n_triangles").distinct()
    )
    assert sorted(collect_rows(counts_df)) == [(3, 2), (20_000, 20_000)]


def test_communities_match_cliques_regardless_of_partitioning(spark, large_scale_spark):
    cliques = [range(first, first + 6) for first in (1, 7, 13, 19)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    expected = sorted(
        (str(node), clique[0], 6) for clique in cliques for node in clique
    )
    for session in (spark, large_scale_spark):
        snapshot = build_snapshot_from_edges(
            session, [*edges, (6, 7), (12, 13), (18, 19), (24, 1)], "knows"
        )
        assert sorted(collect_rows(entity_communities(snapshot))) == expected
