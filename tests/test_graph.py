"""Test the graph algorithms against brute-force reference implementations."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from feedlens.graph import (
    centrality,
    cohesion,
    communities,
    components,
    evolution,
    paths,
)
from feedlens.graph import edges as graph_edges
from feedlens.queries import network
from feedlens.queries.sql_parts import EDGES
from tests import brute_force
from tests.support import assert_rows, run_sql, table


def create_edges_df(spark, edges):
    return table(spark, "src bigint, dst bigint", edges)


def create_vertices_df(spark, ids):
    return table(spark, "id bigint", [(vertex,) for vertex in ids])


def make_pathological_edges():
    """Build a skewed edge list with a hub, a clique, chained cycles, self-loops, parallel edges and min/max IDs."""
    rng = random.Random(3)
    hub = [(0, neighbour) for neighbour in range(1, 60)] + [
        (neighbour, 0) for neighbour in range(40, 70)
    ]
    sparse = [(rng.randrange(70), rng.randrange(70)) for _ in range(60)]
    clique = list(itertools.combinations(range(100, 107), 2))
    cycles = [
        edge
        for n in range(200, 215, 3)
        for edge in [(n, n + 1), (n + 1, n + 2), (n + 2, n), (n + 2, n + 3)]
    ]
    corner_cases = [
        (-(2**63), 2**63 - 1),
        (2**63 - 1, -(2**63)),
        (-(2**63), 100),
        (300, 300),
        (301, 302),
        (301, 302),
    ]
    return hub + sparse + sparse[:10] + clique + cycles + corner_cases


@pytest.fixture(params=["whole", "salted"])
def edges(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(graph_edges, "MIN_ROWS_PER_TASK", 10)
        monkeypatch.setattr(graph_edges, "partitions_for", lambda spark, rows: 8)
    return make_pathological_edges()


@pytest.fixture
def mention_graph(data_dir):
    return run_sql(data_dir, f"SELECT src, dst FROM {EDGES}").fetchall()


def make_random_path_edges(num_vertices):
    vertices = random.Random(5).sample(range(num_vertices), num_vertices)
    return list(itertools.pairwise(vertices))


def test_edge_index_salts_hub_across_partitions_and_sends_one_message_per_edge(spark):
    num_edges = 300_000
    edges_df = spark.range(num_edges).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "id AS dst"
    )
    with graph_edges.indexed(edges_df) as edge_index:
        assert [hub.src for hub in edge_index.hubs.collect()] == [0]
        assert (
            edge_index.edges.where("src = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )
        assert edge_index.send(spark.range(num_edges)).count() == num_edges


def test_edge_index_works_after_cache_is_cleared(spark):
    with graph_edges.indexed(create_edges_df(spark, [(1, 2), (2, 3)])) as edge_index:
        assert edge_index.send(create_vertices_df(spark, [1, 2])).count() == 2
        spark.catalog.clearCache()
        assert_rows(edge_index.send(create_vertices_df(spark, [2])), [(2, 3)])


def test_edge_index_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with graph_edges.indexed(create_edges_df(spark, [(1, 2)])):
        pass
    assert spark.conf.getAll == original_conf


def test_pagerank(spark, edges):
    assert_rows(
        centrality.pagerank(create_edges_df(spark, edges), iterations=7),
        brute_force.pagerank(edges, 7),
    )


def test_hubs_and_authorities(spark, edges):
    result_df = centrality.hubs_and_authorities(
        create_edges_df(spark, edges), iterations=3
    )
    assert_rows(result_df, brute_force.hubs_and_authorities(edges, 3))


def test_strongly_connected_components(spark, edges):
    assert_rows(
        components.strongly_connected_components(create_edges_df(spark, edges)),
        brute_force.strong_components(edges),
    )


def test_label_propagation_ignores_votes_from_hubs(spark, edges):
    result_df = communities.propagate_labels(
        create_edges_df(spark, edges), iterations=6, max_voter_neighbours=6
    )
    assert_rows(result_df, brute_force.propagate_labels(edges, 6, 6))


def test_core_numbers(spark, edges):
    assert_rows(
        cohesion.core_numbers(create_edges_df(spark, edges)),
        brute_force.core_numbers(edges),
    )


def test_distances(spark, edges):
    targets = [3, 17, 106, 215, 300]
    result_df = paths.distances_to(
        create_edges_df(spark, edges), create_vertices_df(spark, targets)
    )
    assert_rows(result_df, brute_force.distances_to(edges, targets))


def test_approximate_reach_is_exact_for_small_sketches(spark, edges):
    expected = [
        (vertex, *counts) for vertex, counts in brute_force.reach_counts(edges).items()
    ]
    assert_rows(paths.approximate_reach(create_edges_df(spark, edges)), expected)


def test_triangles(spark):
    assert_rows(
        cohesion.triangles(create_edges_df(spark, make_pathological_edges())),
        brute_force.triangles(make_pathological_edges()),
    )


@pytest.mark.parametrize(
    "graph",
    [make_pathological_edges(), make_random_path_edges(300)],
    ids=["awkward", "long path"],
)
def test_connected_components(spark, graph):
    vertices = {999, *itertools.chain(*graph)}
    result_df = components.connected_components(
        create_edges_df(spark, graph), create_vertices_df(spark, vertices)
    )
    assert_rows(result_df, brute_force.components(graph, vertices))


def test_strongly_connected_components_on_long_cycle_with_long_tail(spark):
    path = make_random_path_edges(260)
    graph = [*path, (path[199][1], path[0][0])]
    assert_rows(
        components.strongly_connected_components(create_edges_df(spark, graph)),
        brute_force.strong_components(graph),
    )


def test_core_numbers_and_distances_on_cycle_with_long_tail(spark):
    graph = [*itertools.pairwise(range(45)), (44, 42)]
    assert_rows(
        cohesion.core_numbers(create_edges_df(spark, graph)),
        brute_force.core_numbers(graph),
    )
    distances_df = paths.distances_to(
        create_edges_df(spark, graph), create_vertices_df(spark, [44])
    )
    assert_rows(distances_df, brute_force.distances_to(graph, [44]))


def test_modularity_finds_cliques_in_a_ring(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    graph = [edge for clique in cliques for edge in itertools.combinations(clique, 2)]
    graph += [(clique[-1], (clique[-1] + 1) % 30) for clique in cliques]
    labels = {vertex: clique[0] for clique in cliques for vertex in clique}
    expected = [
        (vertex, label, 6, brute_force.modularity(graph, labels))
        for vertex, label in labels.items()
    ]
    assert_rows(
        communities.modularity_communities(create_edges_df(spark, graph)), expected
    )


def test_incremental_label_propagation_matches_full_recomputation(spark, monkeypatch):
    send_modes = []

    def spy_send(index, state, send=graph_edges.EdgeIndex.send):
        send_modes.append("changes" if "sign" in state.columns else "all")
        return send(index, state)

    monkeypatch.setattr(graph_edges.EdgeIndex, "send", spy_send)
    rng = random.Random(5)
    edges_df = create_edges_df(
        spark,
        make_pathological_edges()
        + [tuple(rng.sample(range(300), 2)) for _ in range(600)],
    )
    expected = communities.propagate_weighted_labels(edges_df).collect()
    baseline_full_sends = send_modes.count("all")
    send_modes.clear()
    monkeypatch.setattr(communities, "_MANY_VERTICES", 0)
    monkeypatch.setattr(graph_edges, "MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(graph_edges, "partitions_for", lambda spark, rows: 16)
    assert_rows(communities.propagate_weighted_labels(edges_df), expected)
    assert "changes" in send_modes and send_modes.count("all") < baseline_full_sends


def test_tracks_community_events_across_weeks(spark):
    week1 = date(2024, 2, 12)
    week2 = date(2024, 2, 12) + timedelta(weeks=1)
    weekly_cliques = {
        week1: [
            range(0, 6),
            range(10, 16),
            range(20, 29),
            range(30, 35),
            range(35, 41),
            range(50, 60),
            range(70, 75),
        ],
        week2: [
            range(0, 6),
            range(10, 19),
            range(20, 25),
            range(30, 41),
            range(50, 55),
            range(55, 60),
            range(80, 85),
        ],
    }
    rows = [
        (week, *edge)
        for week, cliques in weekly_cliques.items()
        for c in cliques
        for edge in itertools.combinations(c, 2)
    ]
    weekly_edges_df = table(spark, "week date, src bigint, dst bigint", rows)
    events_df = evolution.track_communities(
        evolution.weekly_communities(weekly_edges_df)
    )
    assert {row.event for row in events_df.where(F.col("week") == week1).collect()} == {
        "formed"
    }
    assert_rows(
        events_df.where(F.col("week") == week2).select(
            "community", "event", "members", "previous_community"
        ),
        [
            (0, "continued", 6, 0),
            (10, "grew", 9, 10),
            (20, "shrank", 5, 20),
            (30, "merged", 11, 35),
            (50, "split", 5, 50),
            (55, "split", 5, 50),
            (70, "faded", 0, 70),
            (80, "formed", 5, None),
        ],
    )


def test_tracks_large_clique_despite_bot_and_without_lookahead(spark):
    weeks = [date(2024, 2, 12) + timedelta(weeks=offset) for offset in range(3)]
    rng = random.Random(1)
    cliques = [range(200), range(200, 232), range(232, 238)]
    stable_edges = [
        edge for clique in cliques for edge in itertools.combinations(clique, 2)
    ]
    stable_edges += [(999, account) for account in range(400)]
    rows = [(week, *edge) for week in weeks for edge in stable_edges]
    rows += [
        (week, *rng.sample(range(300, 360), 2)) for week in weeks for _ in range(60)
    ]
    edges_df = table(spark, "week date, src bigint, dst bigint", rows)

    memberships_df = evolution.weekly_communities(edges_df)
    events_df = evolution.track_communities(memberships_df).where(
        F.col("community") < 238
    )
    expected_events = zip(weeks, ["formed", "continued", "continued"])
    expected = [
        (week, clique[0], event, len(clique))
        for week, event in expected_events
        for clique in cliques
    ]
    assert_rows(events_df.select("week", "community", "event", "members"), expected)

    is_earlier = F.col("week") < weeks[-1]
    assert_rows(
        evolution.weekly_communities(edges_df.where(is_earlier)),
        memberships_df.where(is_earlier).collect(),
    )


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (network.mention_pagerank, brute_force.pagerank),
        (network.hubs_and_authorities, brute_force.hubs_and_authorities),
        (network.mention_strong_components, brute_force.strong_components),
        (network.mention_core_numbers, brute_force.core_numbers),
    ],
)
def test_query_matches_reference_implementation(
    spark, data_dir, mention_graph, query, definition
):
    assert_rows(query(spark, data_dir), definition(mention_graph))


def test_mention_components_include_accounts_without_edges(
    spark, data_dir, mention_graph
):
    accounts = {
        row[0]
        for row in [
            *run_sql(data_dir, "SELECT id FROM users").fetchall(),
            *mention_graph,
        ]
    }
    assert_rows(
        network.mention_components(spark, data_dir),
        brute_force.components(mention_graph, accounts),
    )


def test_influencer_distance(spark, data_dir, mention_graph):
    in_degrees = Counter(dst for _, dst in mention_graph)
    influencers = sorted(
        in_degrees, key=lambda account: (-in_degrees[account], account)
    )[:10]
    assert_rows(
        network.influencer_distance(spark, data_dir),
        brute_force.distances_to(mention_graph, influencers),
    )


def test_approx_influence_reach_is_within_tolerance(spark, data_dir, mention_graph):
    exact = brute_force.reach_counts(mention_graph)
    approx = {
        row[0]: row[1:]
        for row in network.approx_influence_reach(spark, data_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(
        exact[account][0] == hop1 <= hop2 <= hop3
        for account, (hop1, hop2, hop3) in approx.items()
    )
    for index in (1, 2):
        errors = [
            (abs(approx[account][index] - counts[index]), counts[index])
            for account, counts in exact.items()
        ]
        assert all(error <= max(3, 0.5 * count) for error, count in errors)
        assert sum(
            error <= max(2, 0.15 * count) for error, count in errors
        ) >= 0.95 * len(errors)


def test_modularity_communities_are_connected_with_high_modularity(spark, sample_dir):
    graph = run_sql(sample_dir, f"SELECT src, dst FROM {EDGES}").fetchall()
    result_df = network.modularity_communities(spark, sample_dir)
    labels = {row.user_id: row.community for row in result_df.collect()}
    modularity = brute_force.modularity(graph, labels)
    assert modularity >= 0.5
    internal_edges = [
        (src, dst) for src, dst in graph if src != dst and labels[src] == labels[dst]
    ]
    assert_rows(
        result_df,
        [
            (*row, modularity)
            for row in brute_force.components(
                internal_edges, brute_force.neighbours(graph)
            )
        ],
    )
