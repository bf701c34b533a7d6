"""Quality statistics against plain counting, and the verdict on planted outliers."""
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dutytrace.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_statistics_match_plain_counting(spark, data_root):
    rng = random.Random(8)
    pieces = ["a", "b", "c", "é", "\U0001f642", "#", "|x", "\n", "\n", " ", " \n", "\t", " ", "\r", "\x0b", "a b c d e f\n", ""]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(500)] + [None, "", "\n\n", "w " * 60_000]
    texts += [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s")})
    found = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in quality.judge(df).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        assert found[k] == plain(text), text


def test_outliers_go_and_clean_texts_stay(spark):
    # Invented prose in two groups with words of different length, and junk made of symbols or endless words.
    rng = random.Random(5)
    rows = []
    for k in range(600):
        size = 4 if k % 2 else 7
        words = ["".join(rng.choices("abcdefghijklmnop", k=max(1, round(rng.gauss(size, 1.5))))) for _ in range(rng.randint(40, 300))]
        junk = k % 20 == 0
        if junk:
            words = [x + "#$%" for x in words] if k % 40 else [x * 6 for x in words]
        rows.append((k, " ".join(words), "xy"[k % 2], junk))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, junk boolean").withColumn("source", F.lit(None).cast("string"))
    found = {r["doc_id"]: r["kept"] for r in quality.judge(df).collect()}
    assert not any(found[k] for k, *_, junk in rows if junk)
    assert sum(found[k] for k, *_, junk in rows if not junk) >= 0.99 * 570


@pytest.mark.parametrize("size", [49, 50])
def test_a_small_source_of_another_kind_is_measured_by_itself(spark, size):
    # Invented prose in ten sources, and one source whose clean texts are full of symbols, as code is.
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
    rows = [(k, " ".join(word() for _ in range(100)), f"prose{k % 10}") for k in range(300)]
    rows += [(1000 + k, " ".join(word() + rng.choice(["", "", "%", "&", "|"]) for _ in range(100)), "code") for k in range(size)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    assert all(r["kept"] for r in quality.judge(df).collect())


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
