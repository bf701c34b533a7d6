"""Nearest neighbours against exact inner products."""
import numpy as np
from pyspark.sql import functions as F

from dutytrace.llm.neighbours import nearest


def exact(rows, k, asks):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for i, v in rows:
        if asks(i):
            score = (vectors * np.array(v)).sum(1)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), score[j]) for j in order]
    return out


def found(df, k):
    out = {}
    for r in nearest(df, F.col("vec_id") % 20 == 0, k=k).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def recall(got, want):
    hits = sum(len({i for i, _ in got.get(q, [])} & {i for i, _ in best}) for q, best in want.items())
    return hits / sum(map(len, want.values()))


def test_recall_on_tables(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    want, got = exact(rows, 20, lambda i: i % 20 == 0), found(df, 20)
    assert recall(got, want) >= 0.9 and all(len(got[q]) == len(best) for q, best in want.items())


def test_ties_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-3, 4, (60, 4)).astype(float)
    rows = [(k, base[k % 60].tolist()) for k in range(400) if base[k % 60].any()]
    odd = [(1000, None), (1020, [0.0] * 4), (1040, [float("nan"), 1.0, 1.0, 1.0]), (1060, [float("inf"), 1.0, 1.0, 1.0]), (1080, [None, 1.0, 1.0, 1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    want, got = exact(rows, 7, lambda i: i % 20 == 0), found(df, 7)
    assert got.keys() == want.keys() and recall(got, want) >= 0.9


def test_few_rows(spark):
    one = spark.createDataFrame([(20, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert found(one.limit(0), 3) == {} and found(one, 3) == {}
    assert found(one.union(spark.createDataFrame([(3, [1.0, 0.5])], one.schema)), 3) == {20: [(3, 2.0)]}
