"""Centroid clustering against a plain version with Python's whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from loadcast.llm import clusters

ROWS = "vec_id long, embedding array<float>, id string, cluster int"


def plain(vectors, k=8, rounds=10):
    vectors = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in vectors]
    order = sorted(vectors, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        far = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
        return min(range(len(far)), key=far.__getitem__), min(far)

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in vectors:
            members[nearest(v)[0]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = [(i, *nearest(v)) for i, v in vectors]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(far for *_, far in found)
    return sorted(((i, c, far, sum(f for _, o, f in found if o == c), total, digests[c]) for i, c, far in found), key=str)


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(7)
    x = (rng.normal(size=(5, 64))[rng.integers(0, 5, 400)] + 0.7 * rng.normal(size=(400, 64))).astype(np.float32)
    x[50:90] = x[50]
    good = [*((i, v.tolist()) for i, v in enumerate(x)), (3, x[4].tolist()), (3, x[3].tolist()), (None, [0.0] * 64), (2**60 + 1, [100_000.0] * 64)]
    one = [1.0] * 63
    bad = [(900, None), (901, one), (902, [*one, None]), (903, [*one, float("nan")]), (904, [*one, float("-inf")]), (905, [*one, 1e30]), (906, [])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in [*good, *bad]], ROWS)
    for rows in (table, table.repartition(13)):
        got = clusters.clustered(rows)
        assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
        assert sorted((tuple(r) for r in got.collect()), key=str) == plain(good)


def test_few_vectors_are_their_own_centroids(spark):
    table = spark.createDataFrame([(i, [float(i)] * 64, "x", 1) for i in range(3)], ROWS)
    got = clusters.clustered(table).collect()
    assert len({r["cluster"] for r in got}) == 3 and all(r["inertia"] == 0 for r in got)
    assert clusters.clustered(table.limit(0)).count() == 0
