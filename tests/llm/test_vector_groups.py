"""Clusters and near-duplicate links of vectors against plain computations of all distances."""

import hashlib

import numpy as np
import pytest

from rankworks.llm import vector_duplicates
from rankworks.llm.centroids import cluster_vectors
from rankworks.llm.vector_duplicates import near_duplicate_vectors

COLUMNS = "vec_id long, embedding array<double>, label int, component string, cluster string"
NAN, INF = float("nan"), float("inf")


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], COLUMNS).repartition(3)


def clustered(vectors, ids, k, rounds):
    """Plain k-means on the integer grid."""
    grid = np.floor(64 * vectors).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = grid[order[:k]]
    for step in range(rounds + 1):
        apart = ((grid[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = apart.argmin(axis=1)
        if step < rounds:
            for c in set(cluster.tolist()):
                centroids[c] = grid[cluster == c].sum(axis=0) // (cluster == c).sum()
    return {i: (int(c), int(d[c]), centroids[c].tolist()) for i, c, d in zip(ids, cluster, apart, strict=True)}


@pytest.mark.parametrize("k,spread", [(1, 1.0), (7, 1.0), (12, 0.02)])
def test_clusters_equal_plain_k_means(spark, k, spread):
    # The small spread gives many equal points on the grid, and so ties and empty clusters.
    vectors = np.random.default_rng(k).standard_normal((500, 8)) * spread
    vectors[100:300] = vectors[99]
    odd = [(900, None, 1), (901, [NAN] * 8, 1), (902, [1.0], 1), (903, [INF] * 8, 1)]
    rows = table(spark, [(i, v.tolist(), None) for i, v in enumerate(vectors)] + odd)
    got = {r.vec_id: (r.cluster, r.distance, r.centroid) for r in cluster_vectors(rows, 8, k, rounds=3).collect()}
    assert got == clustered(vectors, range(500), k, 3)


def test_few_or_no_vectors_are_clustered(spark):
    rows = table(spark, [(1, [0.0, 1.0], 1), (1, [0.0, 1.0], 1), (2, [5.0, 5.0], 1)])
    assert {(r.vec_id, r.distance) for r in cluster_vectors(rows, 2, 16, rounds=2).collect()} == {(1, 0), (2, 0)}
    assert cluster_vectors(rows.limit(0), 2, 16, rounds=2).count() == 0


def linked(rows, similarity):
    """Links and components by comparing all rows."""
    out = []
    for i, (vec, v, label) in enumerate(rows):
        fine = lambda x: x[1] and x[2] is not None and np.isfinite(x[1]).all() and any(x[1])
        near = [j for j, other in enumerate(rows) if j != i and other[2] == label and fine(rows[i]) and fine(other) and len(other[1]) == len(v)
                and np.dot(v, other[1]) / (np.linalg.norm(v) * np.linalg.norm(other[1])) >= similarity]
        out.append(near)
    component = [r[0] for r in rows]
    while True:
        new = [min([component[i], *(component[j] for j in near)]) for i, near in enumerate(out)]
        if new == component:
            return sorted((r[0], len(near), c) for r, near, c in zip(rows, out, component, strict=True))
        component = new


def make_vectors():
    """Scattered vectors, exact copies, a large group of near copies and a chain of them, over two labels."""
    rng = np.random.default_rng(4)
    scattered = rng.standard_normal((300, 16))
    group = scattered[0] + 0.05 * rng.standard_normal((150, 16))
    chain = np.stack([np.cos(np.arange(30) * 0.15), np.sin(np.arange(30) * 0.15), *np.zeros((14, 30))], axis=1)
    vectors = np.concatenate([scattered, group, chain, np.repeat(scattered[5:6], 40, axis=0), 3 * scattered[9:12]])
    rows = [(1000 - i, v.tolist(), 1 if i < 300 else int(i % 5 > 0)) for i, v in enumerate(vectors)]
    bad = [[0.0] * 16, [NAN] * 16, [INF] * 16, None, [], [1.0], [1.0, None]]
    return rows, [*((2000 + i, v, 1) for i, v in enumerate(bad)), (2100, vectors[0].tolist(), None), (2101, vectors[0].tolist(), None)]


@pytest.mark.parametrize("part", [2048, 60])
def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch, part):
    # Small parts make many shards, of which that of the large group has several parts.
    monkeypatch.setattr(vector_duplicates, "PART_VECTORS", part)
    rows, odd = make_vectors()
    rows.append(rows[3])
    got = near_duplicate_vectors(table(spark, rows + odd)).collect()
    want = linked(rows, 0.98) + sorted((i, 0, i) for i, _, _ in odd)
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_no_vectors_have_no_links(spark):
    assert near_duplicate_vectors(table(spark, make_vectors()[0]).limit(0)).count() == 0
