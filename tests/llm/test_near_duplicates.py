"""Classes of near duplicates against a plain comparison of all pairs."""
import random
import re

from pyspark.sql import functions as F

from dutytrace.llm.near_duplicates import near_duplicates


def shingles(text, n=5):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def classes(texts):
    """By comparing every pair: set size and smallest linked id of each text."""
    sets, low = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}

    def find(k):
        while low[k] != k:
            k = low[k]
        return k

    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                low[y] = x
    return {k: (len(sets[k]), find(k)) for k in ids}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(df).collect()}


def test_chains_copies_and_odd_rows_match_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)] + ["É", "é", "a b"]
    common = rng.choices(vocabulary, k=12)
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three", "É é x y z", "é é x y z"]
    for size in (6, 20, 60, 200):
        for _ in range(4):
            words = rng.choices(vocabulary, k=size) + common
            for _ in range(12):  # each copy changes the one before a little, so chains run out of reach of their start
                texts.append(rng.choice([" ", "\n", "\t "]).join(words))
                words = list(words)
                for _ in range(rng.choice([0, 1, 1, size // 30])):
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rng.shuffle(texts)
    rows = {k * 3 - 20: t for k, t in enumerate(texts)}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string").withColumn("id", F.lit("clash")).repartition(5)
    assert found(df) == classes(rows)


def test_tables_match_all_pairs(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert found(df) == classes({r["doc_id"]: r["text"] for r in df.collect()})


def test_a_large_family_of_copies_stays_one_class(spark):
    words = [f"v{k}" for k in range(100)]
    texts = {k: " ".join([*words[:k % 90], f"x{k}", *words[k % 90 + 1:]]) for k in range(600)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(df) == classes(texts)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == {}
