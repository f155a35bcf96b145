"""K-means on whole numbers, with most centroids ruled out by a few rotated coordinates.

The vectors are turned onto their principal axes once.  Stored beside each vector
are its first coordinates there and the length of the rest.  The distance between
two vectors' first coordinates, plus the squared difference of the two lengths, is
never more than their squared distance.  A round therefore compares a vector in
full only with the centroids that this bound leaves, and does so in whole numbers,
so that neither rounding nor the order of work can change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.storage import Workspace, read

#: Principal axes whose coordinates are stored.
AXES = 12
#: Largest whole number in a vector; squared distances of up to 256 components then fit in 64 bits.
LARGEST = 1 << 26


def _whole(size: int, scale: int):
    """Keep complete, finite vectors and turn them into whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), size), False))
            values = batch["vector"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)  # null becomes NaN
            finite = np.isfinite(values).all(1)
            scaled = np.floor(values[finite] * scale)
            if np.abs(scaled).max(initial=0) > LARGEST:
                raise ValueError(f"a vector has a component over {LARGEST / scale:g}")
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(finite)), _lists(scaled.astype(np.int32))], ["vec_id", "vector"])
    return run


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], np.ascontiguousarray(rows).ravel())


def _rows(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _moments(size: int):
    """Number, sum and sum of products of a task's vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            values = np.column_stack([np.ones(len(batch)), _rows(batch["vector"], size)])
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])
    return run


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal directions in which the vectors vary most, as columns, largest first."""
    sums = vectors.select("vector").mapInArrow(_moments(size), "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) ** 2)
    for row in sums.collect():  # (size + 1) squared numbers, whatever the data
        total[row.place] = row.value
    total = total.reshape(size + 1, -1) / max(1.0, total[0])
    return np.linalg.eigh(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]))[1][:, ::-1]


def project(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """First coordinates on the axes, then the length of the rest."""
    turned = vectors @ axes
    return np.column_stack([turned[:, :AXES], np.sqrt((turned[:, AXES:] ** 2).sum(1))])


def _project(size: int, axes: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = project(_rows(batch["vector"], size).astype(np.float64), axes.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(short)], ["vec_id", "vector", "short"])
    return run


def nearest(vectors: np.ndarray, short: np.ndarray, centroids: np.ndarray, short_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    squares = (short ** 2).sum(1)[:, None] + (short_centroids ** 2).sum(1)
    bound = squares - 2 * short @ short_centroids.T
    bound -= 1e-9 * squares + 1e-3  # more than rounding can add
    own = np.arange(len(vectors))

    def distance(rows: np.ndarray, chosen: np.ndarray | int) -> np.ndarray:
        apart = vectors[rows].astype(np.int64) - centroids[chosen]
        return np.einsum("ij,ij->i", apart, apart)

    cluster = bound.argmin(1)
    best = distance(own, cluster)
    for k in range(len(centroids)):
        left = np.flatnonzero((bound[:, k] <= best) & (cluster != k))
        found = distance(left, k)
        nearer = (found < best[left]) | (found == best[left]) & (k < cluster[left])
        cluster[left[nearer]], best[left[nearer]] = k, found[nearer]
    return cluster, best


def _sums(size: int, model: Broadcast):
    """Number and componentwise sum of a task's vectors by nearest centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = model.value[0]
        total = np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            vectors = _rows(batch["vector"], size)
            cluster, _ = nearest(vectors, _rows(batch["short"], AXES + 1), *model.value)
            order = np.argsort(cluster, kind="stable")
            held, first = np.unique(cluster[order], return_index=True)
            if len(held):
                total[held, 1:] += np.add.reduceat(vectors[order].astype(np.int64), first)
                total[held, 0] += np.diff(first, append=len(order))
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(place, pa.int32()), pa.array(total[cluster, place])],
                                         ["cluster", "place", "value"])
    return run


def _assign(size: int, model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_rows(batch["vector"], size), _rows(batch["short"], AXES + 1), *model.value)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, work: Workspace, size: int = 64, clusters: int = 40, rounds: int = 5, scale: int = 256,
                    seed: str = "2") -> DataFrame:
    """Group vectors by k-means on ``floor(scale * x)``.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers);
    other columns are ignored.  Vectors that don't have ``size`` components, or
    have a null or non-finite one, are left out.  The first centroids are the
    vectors whose ids have the smallest hashes with ``seed``; of rows with equal
    ids, the smaller vectors come first, and rows without an id come last.  With
    fewer vectors there are fewer clusters.  A centroid moves to the floor of
    its vectors' mean, and stays where it is if it has none.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in whole numbers) and
    ``centroid`` (array of long), a row for each vector kept.
    """
    spark = vectors.sparkSession
    whole = work.store(vectors.select("vec_id", F.col("embedding").alias("vector")).mapInArrow(_whole(size, scale), "vec_id long, vector array<int>"), "whole")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(F.asc_nulls_last(key), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, centroid array<long>")
    axes = principal_axes(whole, size)
    stored = work.store(whole.mapInArrow(_project(size, spark.sparkContext.broadcast(axes)), "vec_id long, vector array<int>, short array<double>"), "short")
    share = lambda: spark.sparkContext.broadcast((centroids, project(centroids.astype(np.float64), axes)))
    for _ in range(rounds):
        model, total = share(), np.zeros((len(centroids), size + 1), np.int64)
        sums = stored.mapInArrow(_sums(size, model), "cluster int, place int, value long").groupBy("cluster", "place").agg(F.sum("value").alias("value"))
        for row in sums.collect():  # one number for each component of each centroid
            total[row.cluster, row.place] = row.value
        model.destroy()
        moved = total[:, 0] > 0
        centroids[moved] = total[moved, 1:] // total[moved, :1]
    found = stored.mapInArrow(_assign(size, share()), "vec_id long, cluster int, distance long")
    known = spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return work.store(found, "clusters").join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "centroid")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings, with the spread of each cluster and of all, and a digest of its centroid."""
    found = cluster_vectors(read(spark, tables_dir, "embeddings"), Workspace(spark, "centroid-clustering"))
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"), F.first("centroid").alias("centroid"))
    inertia = found.agg(F.sum("distance")).first()[0] or 0
    facts = spread.select(  # one row for each cluster
        "cluster", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"), F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return found.drop("centroid").join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
