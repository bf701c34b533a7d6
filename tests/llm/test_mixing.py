"""Source mixing: targets by hand, budgets met, reruns equal."""
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dutytrace.llm import mixing


def test_targets_by_hand():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 450, 2).tolist() == pytest.approx([200, 250 * 2 / 3, 250 / 3])
    assert mixing.targets([10, 0, 10], [5, 2, 1], 30, 2).tolist() == [20, 0, 10]
    assert mixing.targets([], [], 0, 2).tolist() == []


def test_budget_is_met_where_lengths_allow():
    lengths, counts = np.array([0, 3, 7, 5000]), np.array([4, 50, 50, 3])
    for budget in (0, 1, 100, 499, 4999, 5003, 10_345, 15_500, 99_999):
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        words = int(lengths @ taken)
        assert abs(budget - words) <= 2 or budget > lengths @ counts == words
    assert mixing.fit_budget(np.array([1, 100]), np.array([3, 1]), 99).tolist() == [0, 1]


def test_mix(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice(["b", "a", "a", "a", "Z", None]), "w " * rng.choice([1, 3, 20, rng.randint(1, 400)])) for k in range(3000)]
    rows += [(5000, "a", None), (5001, "only empty", ""), (5002, "a", "x " * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("target", F.lit("clash"))
    found = mixing.mix(df).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        key = next(s for k, s, _ in rows if k == r["doc_id"])
        sizes[key] += r["size"]
        taken[key] += r["size"] * r["copies"]
        target[key] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert len(found) == len(rows) and {r["doc_id"]: r["size"] for r in found} == {k: len((t or "").split()) for k, _, t in rows}
    order = ["Z", "a", "b", "only empty", None]
    want = mixing.targets([sizes[s] for s in order], [5, 2, 1, 5, 2], 1.5 * sum(sizes.values()), 2)
    assert [target[s] for s in order] == pytest.approx(want.tolist())
    assert all(abs(taken[s] - target[s]) <= max(2, 0.001 * target[s]) for s in order)
    assert sorted(mixing.mix(df.repartition(7)).collect()) == sorted(found)
    assert mixing.mix(df.limit(0)).count() == 0
