import math

import numpy as np
import pytest

from feedlens.llm import embeddings
from feedlens.llm.embeddings import SignHashing, embedding_duplicates
from tests.llm.support import min_id_per_component
from tests.support import assert_rows, table


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 64)
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((400, 32))
    # Cosine similarities within the cluster fall on both sides of the threshold; the arc forms a long transitive chain.
    cluster = noise[0] / np.linalg.norm(noise[0]) + 0.042 * rng.standard_normal(
        (250, 32)
    )
    arc = np.pad(
        [[math.cos(step * 0.3), math.sin(step * 0.3)] for step in range(15)],
        ((0, 0), (0, 30)),
    )
    vectors = rng.permutation(
        np.vstack(
            [noise, cluster, arc, cluster[[0] * 40], 3 * noise[1:9]], dtype=np.float32
        )
    )

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = min_id_per_component(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    result = embedding_duplicates(
        table(spark, "vec_id long, embedding array<float>", enumerate(vectors.tolist()))
    )
    assert_rows(
        result,
        [
            (i, int(adjacency[i].sum()), min_id, min_id == i)
            for i, min_id in component_ids.items()
        ],
    )


def test_invalid_vectors_have_no_links_and_duplicate_ids_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_vectors)]
    vectors = table(
        spark,
        "vec_id long, embedding array<double>, kept string",
        [(*row, "clash") for row in rows],
    )
    singletons = [(i, 0, i, True) for i in [*range(len(invalid_vectors)), 22]]
    assert_rows(
        embedding_duplicates(vectors),
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)],
    )


def test_empty_table_has_no_duplicates(spark):
    assert not embedding_duplicates(
        table(spark, "vec_id long, embedding array<float>", [])
    ).collect()


@pytest.mark.parametrize("vectors", [0, 1_000, 10**6, 10**11])
def test_lsh_plan_bounds_false_negative_rate_at_every_scale(vectors):
    plan = SignHashing.plan(vectors, 0.95, 1e-4)
    assert (
        1 - (1 - math.acos(0.95) / math.pi) ** plan.table_bits
    ) ** plan.tables < 1e-4
    assert vectors / 2**plan.table_bits <= embeddings.BUCKET_VECTORS
