"""The similar-vector join against all pairs, over vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roadflow.llm import similar_vectors as join

SCHEMA = "vec_id long, embedding array<double>, n_links string"


def plain_groups(vectors: dict[int, list[float]]) -> dict[int, tuple[int, int]]:
    ids = sorted(vectors)
    rows = np.array([vectors[i] for i in ids])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= join.MIN_COSINE
    group = np.arange(len(ids))
    for _ in ids:
        group = np.array([group[row].min() for row in near])
    return {i: (int(near[k].sum()) - 1, ids[group[k]]) for k, i in enumerate(ids)}


@pytest.mark.parametrize("block", [16, 64, join.BLOCK_ROWS])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    """Loose and tight clusters, one of them a third of all rows, cut into blocks of several sizes."""
    monkeypatch.setattr(join, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    which = np.where(rng.random(240) < 0.33, 0, rng.integers(0, 12, 240))
    rows = centres[which] + rng.normal(size=(240, 6)) * rng.choice([0.0, 0.1, 0.4], size=(240, 1))
    vectors = {int(i): row.tolist() for i, row in zip(rng.permutation(1000)[:240], rows)}
    got = join.similar_vectors(spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == plain_groups(vectors)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1e-200, 0.0]),
        (2, [1e-200, 0.0]),
        (3, [1e200, 1e199]),
        (4, None),
        (5, []),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [math.inf, 1.0]),
        (10, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        (11, [0.9, math.sqrt(1 - 0.81) + 1e-7]),
    ]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in join.similar_vectors(table).collect())
    alone = [(i, 0, i) for i in (4, 5, 6, 7, 8, 9, 10)]
    # The last vector is just too far from the first two, and near the third.
    assert got == [(0, 0, None), (1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 3, 1), *alone, (11, 1, 1)]
    assert join.similar_vectors(table.limit(0)).count() == 0
