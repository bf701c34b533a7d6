"""Clusters against plain k-means on Python integers."""
import math
import random

from pyspark.sql import functions as F

from dutytrace.llm import centroids


def plain(rows, k, rounds, dims):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (r[0], r[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for n, vs in groups.items():
            centres[n] = [sum(c) // len(vs) for c in zip(*vs)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    inertia = {n: sum(d for _, m, d in found if m == n) for _, n, _ in found}
    return sorted((i, n, d, inertia[n], sum(inertia.values()), centres[n]) for i, n, d in found)


def check(spark, rows, k, dims):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("clash")).repartition(3)
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    found = centroids.cluster(df, F.col("id"), k=k, rounds=4, dims=dims)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, k, 4, dims)


def test_matches_plain_clustering(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(i % 7, 0.6) for _ in range(5)]) for i in range(400)]
    rows += [(i, [rng.choice([0.0, 1.0, -1.0]) for _ in range(5)]) for i in range(400, 500)]  # many ties
    rows += [(500, None), (501, []), (502, [1.0] * 4), (503, [1.0, None, 1.0, 1.0, 1.0]), (504, [math.nan] * 5), (505, [math.inf] + [0.0] * 4)]
    rows += rows[:3]
    for k in (1, 8, 60):
        check(spark, rows, k, 5)


def test_fewer_vectors_than_centroids_and_none(spark):
    check(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-0.1, 2.0])], 8, 2)
    check(spark, [], 8, 2)
