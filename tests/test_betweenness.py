"""Compare betweenness centrality with brute force: exact when every vertex is a pivot, approximate otherwise."""

import pytest

from feedlens.graph.betweenness import betweenness
from feedlens.plans.workspace import ScratchTable
from feedlens.queries.sql_parts import SIMPLE_EDGES
from tests import brute_force
from tests.support import assert_rows, run_sql
from tests.test_graph import make_pathological_edges, create_edges_df


def test_betweenness_is_exact_when_every_vertex_is_a_pivot(spark):
    edges = make_pathological_edges()
    assert_rows(
        betweenness(create_edges_df(spark, edges)),
        brute_force.betweenness(edges).items(),
    )


@pytest.mark.parametrize(
    "edges, expected",
    [
        ([(1, 2), (3, 3)], [(1, 0.0), (2, 0.0)]),
        ([(1, 2), (3, 2)], [(1, 0.0), (2, 1.0), (3, 0.0)]),
        ([(1, 2), (2, 3), (3, 4), (4, 1)], [(vertex, 1 / 6) for vertex in range(1, 5)]),
    ],
)
def test_betweenness_of_single_edge_path_and_cycle(spark, edges, expected):
    assert_rows(betweenness(create_edges_df(spark, edges)), expected)


def test_sampled_pivots_approximate_exact_betweenness(spark, sample_dir):
    edges = run_sql(sample_dir, f"FROM {SIMPLE_EDGES}").fetchall()
    exact = brute_force.betweenness(edges)
    estimates = dict(
        betweenness(create_edges_df(spark, edges), pivots=len(exact) // 3).collect()
    )
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[vertex] - value) <= 0.01 + 0.15 * value
        for vertex, value in exact.items()
    )
    assert all(estimates[vertex] == 0 for vertex, value in exact.items() if value == 0)
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.1)


def test_betweenness_is_exact_across_multiple_blocks_and_batches(spark, monkeypatch):
    monkeypatch.setattr("feedlens.graph.betweenness.MAX_ROWS_PER_TASK", 20)
    monkeypatch.setattr("feedlens.graph.betweenness.PAIRS_PER_WAVE", 1)
    edges = [(vertex, vertex // 4) for vertex in range(40)] + [
        (vertex, vertex % 3) for vertex in range(20, 40)
    ]
    assert_rows(
        betweenness(create_edges_df(spark, edges)),
        brute_force.betweenness(edges).items(),
    )


def test_does_not_materialize_a_row_per_vertex_pivot_pair(spark, monkeypatch):
    row_counts = []

    def save_and_count(scratch_table, df, original_save=ScratchTable.save, **metrics):
        original_save(scratch_table, df, **metrics)
        row_counts.append(scratch_table.rows.count())

    monkeypatch.setattr(ScratchTable, "save", save_and_count)
    edges = [(hub, vertex) for hub in (0, 1) for vertex in range(2, 200)]
    assert_rows(
        betweenness(create_edges_df(spark, edges)),
        brute_force.betweenness(edges).items(),
    )
    assert max(row_counts) <= 2 * len(edges)
