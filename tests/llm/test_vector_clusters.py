"""Clustering against a plain version that compares every vector with every centroid."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from faceoff.llm import queries
from faceoff.llm.centroids import candidates, cluster_vectors, hilbert_keys


def expected(rows, length, clusters, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [list(v) for _, v in start]
    for step in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        chosen = [d.index(min(d)) for d in distances]
        if step < rounds:
            for number in set(chosen):
                members = [v for (_, v), c in zip(kept, chosen) if c == number]
                centroids[number] = [sum(x) // len(members) for x in zip(*members)]
    return [(i, c, min(d), centroids[c]) for (i, _), c, d in zip(kept, chosen, distances)]


@pytest.mark.parametrize("bits", [1, 2, 5])
def test_neighbours_on_the_curve_are_neighbours_in_space(bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * 3), axis=-1).reshape(-1, 3)
    keys = [k.tobytes() for k in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(keys)
    path = cells[np.argsort(np.array(keys, dtype=object))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_bounds_never_exclude_a_nearest_centroid():
    rng = np.random.default_rng(1)
    for _ in range(200):
        centroids, vectors = rng.integers(-9, 10, (12, 4)), rng.integers(-5, 6, (6, 4)) + rng.integers(-9, 10, 4)
        found = candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
        assert set(((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)) <= set(found)


def test_odd_vectors_ties_and_repeated_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(-3, 4, 3) / 4 + (i % 4)).tolist()) for i in range(900)]
    rows += [(1000 + i, [0.5, 0.5, 0.5]) for i in range(600)] + rows[:5]
    rows += [(2000, None), (2001, [1.0, 2.0]), (2002, [1.0, None, 2.0]), (2003, [1.0, float("nan"), 2.0]), (2004, [1.0, float("inf"), 2.0]), (2005, [])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(frame, length=3, clusters=7, rounds=3)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in got.collect()) == sorted(expected(rows, 3, 7, 3))
    few = frame.where("vec_id < 2")
    assert {r.distance for r in cluster_vectors(few, 3, 7, 2).collect()} == {0}
    assert cluster_vectors(frame.where("vec_id < 0"), 3, 7, 2).count() == 0
    assert cluster_vectors(frame.limit(9).selectExpr("cast(null as long) vec_id", "embedding"), 3, 2, 2).count() == 9


def test_given_embeddings(spark, small_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    want = expected(rows, 64, 40, 5)
    by_cluster = {c: sum(d for _, k, d, _ in want if k == c) for _, c, _, _ in want}
    got = queries.vector_clusters(spark, small_dir).collect()
    assert sorted(map(tuple, got)) == sorted(
        (i, c, d, by_cluster[c], sum(by_cluster.values()), sha256(",".join(map(str, v)).encode()).hexdigest()) for i, c, d, v in want)
