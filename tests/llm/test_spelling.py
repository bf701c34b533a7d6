"""Spelling variants against a comparison of all pairs."""
import random
from collections import Counter

from pyspark.sql import functions as F

from dutytrace.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]


def plain(words):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if c >= 2}
    form, out = {}, {}
    for w in n:
        near = sorted((-n[x], x) for x in n if one_edit(w, x))
        form[w] = near[0][1] if near and -near[0][0] >= 10 * n[w] else None
        out[w] = len(near)
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n[w], out[w], n.get(form[w])) for w in n}


def found(df):
    rows = spelling.variants(df).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def test_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abßé", k=rng.choice([1, 2, 3, 7, 8, 9, 12, 17, 40])))
        for count in (400, 30, 3, 2, 1):  # each spelling changes the one before, so forms make chains
            words += [word] * count
            at, letter = rng.randrange(len(word) + 1), rng.choice("abßéz")
            word = rng.choice([word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:], (word[:at] + word[at + 1:]) or "a"])
    long = "ab" * 3_000
    words += [long] * 20 + [long[:2_000] + "x" + long[2_000:]] * 2 + [long[:5_000] + "x" + long[5_001:]] * 2 + [None] * 3
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").withColumn("n", F.lit("clash"))
    assert found(df) == plain(words)


def test_runs_are_whole_and_lower_case(spark):
    texts = ["Abcdefg hij ÀBCDEFGH1abcdefghi", None, "", "short", "x" * 20_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("word", F.lit("clash"))
    assert sorted(r["word"] for r in spelling.runs(df).collect()) == sorted(["abcdefg", "abcdefghi", "Àbcdefgh", "x" * 20_000])


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "word string")) == {}


def test_places_of_words_are_not_broadcast(spark):
    words = spark.createDataFrame([(1, "lantern"), (2, "lanterns")], "id long, word string")
    plan = spelling._begun(words, *spelling._edges(words))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
