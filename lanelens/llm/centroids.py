"""Cluster vectors around centroids, exactly, with a search that goes from coarse to fine.

Components become integers, and vectors and centroids pass an integer
Walsh-Hadamard transform, which keeps squared distances up to the factor 64.
Its coefficients are ordered from few sign changes to many.  Distances are
summed in that order, a few coefficients at a time.  A sum only grows, so a
centroid whose sum so far exceeds the whole distance of another one is out;
those that remain are summed over all 64 coefficients.  All of it is integer
arithmetic: equal distances are recognised, and any order of the rows gives
the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.session import materialize, run_folder
from lanelens.sources.tables import read_table

SIZE = 64
SCALE = 256
#: Distances of vectors with greater components would not fit 64 bits.
GREATEST = 65_535
#: Numbers of coefficients after which centroids are ruled out.
STEPS = (4, 8, 16, 32, SIZE)
ROWS = 4096


def _transform(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; twice gives 64 times the row."""
    step = 1
    while step < SIZE:
        x = x.reshape(-1, SIZE // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2)
        step *= 2
    return x.reshape(-1, SIZE)


_SIGNS = _transform(np.eye(SIZE, dtype=np.int64))
COARSE_FIRST = np.argsort((_SIGNS[:, 1:] != _SIGNS[:, :-1]).sum(1))


def coefficients(integers: np.ndarray) -> np.ndarray:
    return _transform(integers.astype(np.int64))[:, COARSE_FIRST]


def integers(coefs: np.ndarray) -> np.ndarray:
    """What ``coefficients`` was given."""
    plain = np.empty_like(coefs)
    plain[:, COARSE_FIRST] = coefs
    return _transform(plain) // SIZE


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest centroid, squared distance) of each row, from coefficients; of equally near ones the first."""
    n, k = len(vectors), len(centroids)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row, which = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    sums = np.zeros(n * k, np.int64)
    bound = np.full(n, np.iinfo(np.int64).max)
    done = 0
    for upto in STEPS:
        sums += ((vectors[row, done:upto] - centroids[which, done:upto]) ** 2).sum(1)
        done = upto
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(sums, starts)
        leads = np.flatnonzero(sums == least[row])
        leads = leads[np.flatnonzero(np.diff(row[leads], prepend=-1))]
        if upto < SIZE:
            bound = np.minimum(bound, ((vectors - centroids[which[leads]]) ** 2).sum(1))
            left = sums <= bound[row]
            row, which, sums = row[left], which[left], sums[left]
    return which[leads], least // SIZE


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, SIZE)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def transformed(vectors: DataFrame) -> DataFrame:
    """(vec_id, coefs) of the vectors with exactly 64 components, each a number of at most ``GREATEST``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            found = coefficients(np.floor(SCALE * _matrix(batch["embedding"], np.float64))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * SIZE, pa.array(found.ravel()))],
                ["vec_id", "coefs"])

    whole = F.coalesce((F.size("embedding") == SIZE) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) <= GREATEST, F.lit(False))), F.lit(False))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(whole)
            .mapInArrow(rows, "vec_id long, coefs array<int>"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """Coefficients of the ``k`` vectors with the smallest SHA-256 of seed and id; vectors without an id don't count."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where("vec_id IS NOT NULL").orderBy(digest, "coefs").limit(k).select("coefs").collect()
    return np.array([r.coefs for r in chosen], np.int64).reshape(-1, SIZE)


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the mean of their vectors, rounded down; those without vectors stay."""
    k = len(centroids)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, SIZE), np.int64)
        for batch in _blocks(batches):
            coefs = _matrix(batch["coefs"], np.int64)
            found, _ = nearest(coefs, centroids)
            order = np.argsort(found, kind="stable")
            there, starts = np.unique(found[order], return_index=True)
            if len(there):
                sums[there] += np.add.reduceat(coefs[order], starts)
            counts += np.bincount(found, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(integers(sums)[used].tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"])

    totals = vectors.select("coefs").mapInArrow(rows, "cluster int, n long, sums array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(SIZE)]).alias("sums"))
    moved = integers(centroids)
    for cluster, n, sums in totals.collect():  # one row for each centroid at most
        moved[cluster] = [s // n for s in sums]
    return coefficients(moved)


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) of each vector, the integer centroids) after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null, of
    another length than 64, or with a component that is null, not a number,
    infinite or beyond ``GREATEST`` are left out.  Repeated rows count each;
    a vector without an id is clustered but never a first centroid.  With
    fewer than ``k`` vectors there are fewer centroids, without any none.
    Only centroids and their sums reach the driver.
    """
    work = run_folder(vectors.sparkSession, "centroids")
    kept = materialize(transformed(vectors), f"{work}/coefficients")
    centroids = first_centroids(kept, k, seed)
    if not len(centroids):
        return kept.selectExpr("vec_id", "0 AS cluster", "0L AS distance").where("false"), centroids
    for _ in range(rounds):
        centroids = _means(kept, centroids)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            found, distance = nearest(_matrix(batch["coefs"], np.int64), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(found, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = materialize(kept.mapInArrow(rows, "vec_id long, cluster int, distance long"), f"{work}/assigned")
    return assigned, integers(centroids)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster and distance, the summed distances of the cluster and of all, and the centroid's digest."""
    assigned, centroids = cluster(read_table(spark, folder, "embeddings"))
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    figures = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
               for c, total in inertia.items()]
    # One row for each centroid at most.
    clusters = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
