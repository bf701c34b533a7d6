"""Exact copies against plain grouping by text."""
import random
import re
import tempfile
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from dutytrace.llm.exact_copies import CopyIndex


def plain(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(i)
    return sorted((i, max(ids), len(ids)) for ids in groups.values() for i in ids)


def check(index, rows):
    found = index.decisions().collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == plain(rows)
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len({x[1] for x in plain(rows)}) and all(r["doc_id"] == r["keep_id"] for r in kept)


def texts(rng, first, n):
    return [(i, rng.choice([None, "", " ", "Same text", "same TEXT", "É", "é", "x" * 50_000, f"own {i}", f"Pair {i // 2}"])) for i in range(first, first + n)]


def write(spark, rows, folder):
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash")).repartition(3).write.mode("append").parquet(folder)


def test_copies_are_found_across_deliveries(spark):
    rng, source, folder = random.Random(5), tempfile.mkdtemp() + "/docs", tempfile.mkdtemp()
    first, second = texts(rng, 0, 200), texts(rng, 200, 100)
    write(spark, first, source)
    CopyIndex(spark, source, folder).update()
    check(CopyIndex(spark, source, folder), first)
    write(spark, second, source)
    index = CopyIndex(spark, source, folder)
    for _ in range(2):  # without new files nothing changes
        index.update()
        check(index, first + second)


def test_different_texts_with_one_digest_stay_apart(spark):
    source = tempfile.mkdtemp() + "/docs"
    rows = texts(random.Random(6), 0, 150)
    write(spark, rows, source)
    index = CopyIndex(spark, source, tempfile.mkdtemp(), digest=lambda text: F.encode(F.left(text, F.lit(1)), "UTF-8"))
    index.update()
    check(index, rows)


def test_repeated_rows_keep_one_and_empty_tables_none(spark):
    source = tempfile.mkdtemp() + "/docs"
    write(spark, [(1, "a")] * 3, source)
    index = CopyIndex(spark, source, tempfile.mkdtemp())
    index.update()
    assert sorted((r["keep_id"], r["group_size"], r["kept"]) for r in index.decisions().collect()) == [(1, 3, False), (1, 3, False), (1, 3, True)]
    source = tempfile.mkdtemp() + "/docs"
    write(spark, [], source)
    index = CopyIndex(spark, source, tempfile.mkdtemp())
    index.update()
    assert index.decisions().count() == 0


def test_state_takes_no_more_disk_than_it_fills(spark):
    source = tempfile.mkdtemp() + "/docs"
    write(spark, [(1, "a"), (2, "b")], source)
    local = Path(spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf()))
    before = set(local.rglob("MANIFEST-*"))
    CopyIndex(spark, source, tempfile.mkdtemp()).update()
    made = set(local.rglob("MANIFEST-*")) - before
    assert made and max(512 * f.stat().st_blocks for f in made) < 1 << 20
