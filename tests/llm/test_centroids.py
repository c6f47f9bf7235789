"""Clusters against a plain search over all centroids."""

import hashlib

import numpy as np

from lanelens.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def _vectors(n, seed=1):
    rng = np.random.default_rng(seed)
    return np.round(rng.normal(size=(n, 64)) * rng.choice([0.05, 0.3, 40], (n, 1)) * 64) / 256


def _plain(ids, vectors, k, rounds, seed):
    x = np.floor(256 * vectors).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:k]
    c = x[first]
    for step in range(rounds + 1):
        distances = ((x[:, None] - c) ** 2).sum(2)
        found = distances.argmin(1)
        if step < rounds:
            c = np.array([x[found == i].sum(0) // (found == i).sum() if (found == i).any() else c[i] for i in range(len(c))])
    return found, distances.min(1), c


def test_transform_keeps_distances_and_comes_back():
    x = np.floor(256 * _vectors(50)).astype(np.int64)
    coefs = centroids.coefficients(x)
    assert (centroids.integers(coefs) == x).all()
    assert (((coefs[0] - coefs) ** 2).sum(1) == 64 * ((x[0] - x) ** 2).sum(1)).all()
    largest = np.full((1, 64), 256 * centroids.GREATEST)
    _, far = centroids.nearest(centroids.coefficients(-largest), centroids.coefficients(largest))
    assert far[0] == 64 * (2 * 256 * centroids.GREATEST) ** 2


def test_nearest_takes_the_first_of_equally_near_centroids():
    x = np.random.default_rng(2).integers(-2, 3, (3000, 64))
    c = np.concatenate([x[:20], x[:20], np.zeros((1, 64), int), np.ones((1, 64), int)])
    distances = ((x[:, None] - c) ** 2).sum(2)
    found, distance = centroids.nearest(centroids.coefficients(x), centroids.coefficients(c))
    assert (found == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_clusters_equal_a_plain_search(spark, tmp_path):
    vectors = _vectors(400)
    vectors[100:160] = vectors[100]  # copies
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [1.0] * 63, ""), (902, [1.0] * 65, ""), (903, [None] + [1.0] * 63, ""),
           (904, [float("nan")] + [1.0] * 63, ""), (905, [float("inf")] * 64, ""), (906, [], ""), (907, [1e300] * 64, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found, distance, plain = _plain(range(400), vectors, 40, 5, 2)
    got = {r.vec_id: r for r in centroids.cluster_embeddings(spark, str(tmp_path)).collect()}
    assert len(got) == 400
    for i, r in got.items():
        digest = hashlib.sha256(",".join(map(str, plain[found[i]])).encode()).hexdigest()
        assert tuple(r)[1:] == (found[i], distance[i], distance[found == found[i]].sum(), distance.sum(), digest)


def test_few_vectors_none_and_vectors_without_id(spark):
    vectors = _vectors(3)
    rows = spark.createDataFrame([(i or None, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA)
    clusters, middle = centroids.cluster(rows.unionByName(rows), k=40, rounds=1)
    assert clusters.count() == 6 and 0 < len(middle) <= 6
    clusters, middle = centroids.cluster(rows.where("false"))
    assert clusters.isEmpty() and len(middle) == 0
    assert clusters.columns == ["vec_id", "cluster", "distance"]
