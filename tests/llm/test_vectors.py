"""Embedding links and components against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from test_simhash import smallest_reachable

from starmart.llm import vectors


@pytest.mark.parametrize("block_rows,copy_cost", [(1500, 1000), (30, 1000), (1500, 0), (30, 0)])
def test_links_equal_all_pairs(spark, monkeypatch, block_rows, copy_cost):
    monkeypatch.setattr(vectors, "COPY_COST", copy_cost)  # free copies lead to many pivots
    draw, rows = np.random.default_rng(4), []
    for centre in draw.normal(size=(12, 16)):
        rows += [(centre + draw.normal(size=16) * spread).tolist() for spread in draw.uniform(0.05, 0.5, 20)]
    rows += rows[:5] + [(2 * np.array(rows[7])).tolist()]
    labels = [None if i % 41 == 0 else int(i % 3 == 0) for i in range(len(rows))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0] * 3, [1.0] * 3]
    data = [(i, v, k) for i, (v, k) in enumerate(zip(rows + odd, labels + [1] * len(odd)))]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")
    x = np.array(rows, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.93
    pairs = [(i, j) for i in range(len(x)) for j in range(i) if near[i, j] and labels[i] == labels[j] and labels[i] is not None]
    pairs.append((len(data) - 1, len(data) - 2))
    expected = smallest_reachable(range(len(data)), pairs)
    links = np.bincount(np.array(pairs).ravel(), minlength=len(data))
    got = vectors.near_vectors(table, block_rows=block_rows).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {
        i: (links[i], expected[i], expected[i] == i) for i in range(len(data))}
    assert vectors.near_vectors(table.limit(0)).count() == 0
