"""K-means in whole numbers against plain numpy over all centroids."""

import hashlib
import math

import numpy as np
import pytest

from sentiflow.llm import centroid_clustering as cc
from sentiflow.llm.storage import Workspace

VECTORS = "vec_id long, embedding array<float>, label int, cluster string"


def brute_force(rows, size, clusters, rounds=5):
    """Cluster, distance and final centroid of every vector, comparing all of them with all centroids."""
    kept = [(i, np.floor(256 * np.array(v, np.float64)).astype(np.int64)) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest()
    start = sorted(kept, key=lambda r: (r[0] is None, digest(r[0]), r[1].tolist()))[:clusters]
    centroids, vectors = np.array([v for _, v in start]), np.array([v for _, v in kept])
    for left in range(rounds, -1, -1):
        distance = ((vectors[:, None] - centroids) ** 2).sum(2)
        own = distance.argmin(1)
        if left:
            for k in set(own):
                centroids[k] = vectors[own == k].sum(0) // (own == k).sum()
    return sorted((str(i), int(k), int(d[k]), centroids[k].tolist()) for (i, _), k, d in zip(kept, own, distance, strict=True))


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 20)) * rng.gamma(1, 1, 20)
    vectors = (centres[rng.integers(9, size=700)] + rng.normal(size=(700, 20)) * 0.2).astype(np.float32)
    vectors[300:340] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], VECTORS).repartition(5)
    found = cc.cluster_vectors(docs, Workspace(spark, "test"), size=20, clusters=15).collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance, r.centroid) for r in found) == brute_force(rows, 20, 15)


def test_ties_odd_vectors_and_few_rows(spark):
    size = 14
    unit = lambda *at: [float(i in at) for i in range(size)]
    rows = [(1, unit(0)), (2, unit(0)), (3, unit(1)), (4, unit(0, 1)), (4, unit(0, 1)), (4, unit(2)), (None, unit(3)), (5, None), (6, []), (7, unit(1)[1:]),
            (8, [*unit()[1:], None]), (9, [*unit()[1:], float("nan")]), (10, [*unit()[1:], float("inf")]), (11, [-x / 3 for x in unit(5)])]
    docs = spark.createDataFrame([(i, v, None, None) for i, v in rows], VECTORS)
    for clusters in (1, 3, 40):
        found = cc.cluster_vectors(docs, Workspace(spark, "test"), size=size, clusters=clusters).collect()
        assert sorted((str(r.vec_id), r.cluster, r.distance, r.centroid) for r in found) == brute_force(rows, size, clusters)
    assert cc.cluster_vectors(docs.limit(0), Workspace(spark, "test"), size=size).count() == 0
    with pytest.raises(Exception, match="component over"):
        cc.cluster_vectors(spark.createDataFrame([(1, [1e20] * size, 1, "x")], VECTORS), Workspace(spark, "test"), size=size)
