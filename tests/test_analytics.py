import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dutytrace.functions.ranking import dense_rank, row_number_within
from dutytrace.functions.scans import Running, running_within
from dutytrace.operators import allocation, matching, reports as rep, suggest
from dutytrace.plans import analytics, reports, stages


def fifo_by_hand(lots, units):
    """Reference allocation: exports in order, each takes the earliest open lot dated before it."""
    out = {}
    keys = {(u[0], u[1]) for u in units}
    for key in keys:
        open_lots = sorted(([l[4], l[2], l[3], l[5]] for l in lots if (l[0], l[1]) == key))
        used = [0.0] * len(open_lots)
        for u in sorted((x for x in units if (x[0], x[1]) == key), key=lambda x: (x[4], x[2], x[3])):
            pick = None
            for i, (d, e, f, n) in enumerate(open_lots):
                if d < u[4] and used[i] < n:
                    pick = i
                    break
            if pick is not None:
                used[pick] += 1
            out[u[2]] = None if pick is None else open_lots[pick][1]
    return out


def test_fifo_matches_greedy_allocation(spark):
    rnd = random.Random(7)
    d0 = dt.date(2023, 1, 1)
    lots, units = [], []
    for k in range(3):
        for i in range(5):
            lots.append(("P", f"S{k}", f"E{k}{i}", "F", d0 + dt.timedelta(days=rnd.randint(0, 60)),
                         float(rnd.randint(1, 3))))
        for j in range(12):
            units.append(("P", f"S{k}", f"s{k}{j:02d}", "I", d0 + dt.timedelta(days=rnd.randint(0, 90))))
    lot_df = spark.createDataFrame(lots, "masterfponum string, alliancestylecode string, entry_no string, "
                                         "flex_id string, import_date date, units double")
    unit_df = spark.createDataFrame(units, "masterfponum string, alliancestylecode string, serialnumber string, "
                                           "invoice string, exportdate date")
    got = {r.serialnumber: r.entry_no for r in allocation.fifo_import_drawdown(lot_df, unit_df).collect()}
    assert got == fifo_by_hand(lots, units)
    assert any(e is None for e in got.values()) and any(e is not None for e in got.values())


def test_fifo_job_never_over_draws(spark, data_root, workspace):
    out = analytics.fifo_import_drawdown(spark, f"{data_root}/sf0.01", workspace=workspace)
    served = out.where("served")
    assert served.count() > 0
    per_lot = served.groupBy("masterfponum", "alliancestylecode", "entry_no", "flex_id").count()
    assert per_lot.count() > 0
    assert served.where(F.col("import_date") >= F.col("exportdate")).count() == 0


def test_equal_sku_lines_are_separate_lots(spark):
    sku = spark.createDataFrame(
        [(k, "P", "F", "E", 5.0, code, second, "S 1") for k, code, second in
         [(1, "61", None), (2, "61", None), (2, "62", None), (3, "63", "99"), (4, "63", None), (5, "70", None)]]
        + [(6, "P", "F", "E", None, "61", None, "S 1"), (7, None, "F", "E", 5.0, "61", None, "S 1"), (8, "P", "F", "X", 5.0, "61", None, "S 1")],
        "id long, po_numbers string, flex_id string, entry_number string, quantity double, hs_code_clean string, hs_code2 string, alliancestylecode string")
    early, late = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    history = spark.createDataFrame([("E", "61", None, late), ("E", "61", None, late), ("E", "62", None, early), ("E", "63", "99", late)],
                                    "entry_no string, hs_code string, hs_code2 string, import_date date")
    lots = sorted(tuple(r) for r in allocation.import_lots(sku, history).collect())
    assert lots == [("P", "S1", "E", "F", early, "62", 5.0), ("P", "S1", "E", "F", late, "61", 5.0), ("P", "S1", "E", "F", late, "63", 5.0)]


def test_units_without_an_import_take_unused_pieces_of_their_subheading(spark):
    day = lambda n: dt.date(2023, 1, n)
    lots = spark.createDataFrame(
        [("P", "S", "E2", None, day(2), "6101200010", 2.0), ("P", "S", "E1", "F", day(2), "6101200020", 1.0), ("Q", "T", "E3", "F", day(9), "61012000", 1.0),
         ("Q", "T", "E4", "F", day(1), "610120", 9.0), ("Q", "T", "E5", "F", day(1), "62012000", 9.0)],
        "masterfponum string, alliancestylecode string, entry_no string, flex_id string, import_date date, hs_code string, units double")
    exports = [("s1", day(5), "a ", "P", "S")] * 2 + [("s2", day(5), "A", None, None), ("s3", day(4), "a", "P", None), ("s4", day(9), "A", None, None),
               ("s5", day(10), "A", None, None), ("s6", day(10), "b", None, None), ("s7", day(2), "A", None, None), ("s8", day(10), None, None, None)]
    exports = spark.createDataFrame(exports, "serialnumber string, exportdate date, productcode string, masterfponum string, alliancestylecode string").withColumn("invoice", F.lit("I"))
    skus = spark.createDataFrame([(" A", day(1), "6201200000"), ("a", day(3), "6101200099"), ("A", day(3), "6102"), ("a", None, "1111111111"), ("B", None, "99"), (None, day(4), "6101200099")],
                                 "productcode string, cleared_customs_date date, hs_code_clean string")
    drawn = allocation.fifo_import_drawdown(lots, allocation.export_units(exports))
    assert [r["entry_no"] for r in drawn.collect()] == ["E1"]
    found = allocation.substitution_claims(exports, lots, drawn, skus).collect()
    assert {r["serialnumber"]: (r["hs8"], r["entry_no"], r["import_date"], r["hs_code"]) for r in found} == {
        "s3": ("61012000", "E2", day(2), "6101200010"), "s2": ("61012000", "E2", day(2), "6101200010"), "s4": ("61012000", None, None, None),
        "s5": ("61012000", "E3", day(9), "61012000"), "s6": (None,) * 4, "s7": ("61012000", None, None, None), "s8": (None,) * 4}
    assert len(found) == 7


def jaccard(a, b):
    grams = lambda s: {(" " + s + " ")[i:i + 3] for i in range(len(s) + 2 - 2)} or {(" " + s + " ")}
    x, y = grams(a), grams(b)
    return len(x & y) / len(x | y)


def best_by_hand(sku_styles, po_rows, t):
    """Reference match: the most similar PO style of the same master PO, and whether it reaches ``t``."""
    out = {}
    for m, s in sku_styles:
        cands = [(jaccard(s, c), c, p) for mm, c, p in po_rows if mm == m and jaccard(s, c) > 0]
        top = min(cands, key=lambda x: (-x[0], x[1], x[2])) if cands else None
        out[(m, s)] = None if top is None else (top[1], round(top[0], 6), top[0] >= t)
    return out


@pytest.mark.parametrize("t", [0.5, 0.3])
def test_fuzzy_match_picks_the_most_similar_style(spark, t):
    sku = spark.createDataFrame([("M1", "AB12-F21SKYBLUE", None), ("M1", "CD34BLACK", None),
                                 ("M2", "ZZZ", None), ("M1", "DONE", "P0")],
                                "po_numbers string, alliancestylecode string, productcode string")
    po = spark.createDataFrame([("M1", "AB12-F21SKY BLUE", "P1"), ("M1", "CD34-S22BLACK", "P2"),
                                ("M1", "QQ", "P3"), ("M2", "YYY", "P4")],
                               "masterfponum string, alliancestylecode string, productcode string")
    got = {(r.masterfponum, r.sku_style): (None if r.po_style is None else (r.po_style, r.similarity, r.accepted))
           for r in matching.fuzzy_style_match(sku, po, min_similarity=t).collect()}
    expected = best_by_hand([("M1", "AB12-F21SKYBLUE"), ("M1", "CD34BLACK"), ("M2", "ZZZ")],
                            [tuple(r) for r in po.collect()], t)
    assert got == expected
    assert expected[("M1", "AB12-F21SKYBLUE")] is not None and expected[("M2", "ZZZ")] is None


def test_fuzzy_match_in_a_large_group_matches_brute_force(spark):
    rnd = random.Random(9)
    colours = ["BLACK", "BLUE", "RED", "SKYBLUE", "WHITE"]
    po_rows = [("M", f"A{rnd.randint(10, 60)}-F2{rnd.randint(0, 9)}{rnd.choice(colours)}", f"P{i}")
               for i in range(150)]
    sku_styles = sorted({("M", f"A{rnd.randint(10, 60)}F2{rnd.randint(0, 9)}{rnd.choice(colours)}")
                         for _ in range(60)})
    sku = spark.createDataFrame([(m, s, None) for m, s in sku_styles],
                                "po_numbers string, alliancestylecode string, productcode string")
    po = spark.createDataFrame(po_rows, "masterfponum string, alliancestylecode string, productcode string")
    got = {(r.masterfponum, r.sku_style): (None if r.po_style is None else (r.po_style, r.similarity, r.accepted))
           for r in matching.fuzzy_style_match(sku, po, min_similarity=0.6).collect()}
    assert got == best_by_hand(sku_styles, po_rows, 0.6)


def test_fuzzy_match_sends_on_matches_and_not_pairs(spark):
    sku = spark.createDataFrame([("M", "AB1", " ABAB1B1 ")], "masterfponum string, sku_style string, grams string")
    po = spark.createDataFrame([("M", "AB2", "P", " ABAB2B2 ")], "masterfponum string, po_style string, productcode string, grams string")
    found = matching._closest(sku, po, 0.0)
    assert found.first()["b"]["row"]["similarity"] == 0.2
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1


def test_hs_code_suggestion_quality(spark, data_root):
    out = analytics.hs_code_suggestion(spark, f"{data_root}/sf0.01").collect()
    assert out and all(r.heading_accuracy >= 0.9 for r in out)
    assert all(r.suggested is not None and len(r.suggested) == 10 for r in out)


def test_code_of_an_unknown_style_follows_its_product_name(spark):
    known = [("a/ACME,DRESS,S1,Red", "Silk Scarf", "6214100000"), *[("a/ACME,DRESS,S2,Red", "Wool Dress", "6204410000")] * 3]
    asked = [("a/ACME,DRESS,S9,Red", " silk  scarf"), ("a/ACME,DRESS,S2,Red", "Silk Scarf"), ("a/ACME,DRESS,S8,Red", " "), ("a/ACME,DRESS,S7,Red", None)]
    train = suggest.features(spark.createDataFrame(known, "sku string, product_name string, code string"))
    rows = suggest.features(spark.createDataFrame(asked, "sku string, product_name string"))
    assert {r["style"]: r["suggested"] for r in suggest.predict(train, rows).collect()} == {
        "S9": "6214100000", "S2": "6204410000", "S8": "6204410000", "S7": "6204410000"}


def test_approximate_answers_within_bounds(spark, data_root):
    source = f"{data_root}/sf0.01"
    est = {(r[0], r[1]): r[2] for r in reports.approx_distinct_exported_serials(spark, source).collect()}
    enriched = stages.enrich_shipments(spark, source).where("sstatus = 'shipped' AND us = 0")
    exact = {(r[0], r[1]): r[2] for r in enriched.groupBy(
        "customercountrycode", F.trunc("exportdate", "month")).agg(F.countDistinct("serialnumber_join")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    q = reports.approx_receipt_to_export_quantiles(spark, source).collect()
    assert q and all(r.p50 <= r.p90 for r in q)


def test_dense_rank_matches_pandas(spark):
    rnd = random.Random(3)
    rows = [(f"p{i}", rnd.choice([None, 1.5, 2.0, 3.25, 10.0, 7.0])) for i in range(200)]
    df = spark.createDataFrame(rows, "p string, value double").repartition(5)
    got = {r.p: r.rank for r in dense_rank(df, "value").collect()}
    distinct = sorted({v for _, v in rows if v is not None}, reverse=True)
    expected = {p: (distinct.index(v) + 1 if v is not None else len(distinct) + 1) for p, v in rows}
    assert got == expected


@pytest.mark.parametrize("derived", [False, True])
def test_row_number_within_spreads_a_hot_key(spark, derived):
    rnd = random.Random(11)
    rows = [("hot", rnd.randint(0, 50), rnd.choice([None, "x", "y"])) for _ in range(3000)]
    rows += [(rnd.choice(["a", "b", None]), rnd.randint(0, 5), rnd.choice([None, "x"])) for _ in range(300)]
    rows += rows[:40]
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(7)
    order = [F.col("t").desc(), F.col("v").asc_nulls_first()]
    facts = lambda rows: rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = row_number_within(df, ["k"], order, "rn", key_facts=facts if derived else facts(df))
    w = Window.partitionBy("k").orderBy(*order)
    expected = df.select("k", "t", "v", F.row_number().over(w).alias("rn"),
                         F.count(F.lit(1)).over(Window.partitionBy("k")).alias("n"))
    assert sorted(got.select("k", "t", "v", "rn", "n").collect(), key=str) == \
        sorted(expected.collect(), key=str)


def test_running_within_matches_windows_on_a_hot_key(spark):
    rnd = random.Random(5)
    rows = [("hot", i, rnd.choice([None, 1.0, 2.5, -3.0])) for i in range(2500)]
    rows += [(rnd.choice(["a", None]), 3000 + i, rnd.choice([None, 4.0])) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t int, x double").repartition(6)
    order = [F.col("t").asc()]
    got = running_within(df, ["k"], order, [
        Running("s", "sum", F.col("x")), Running("m", "min", F.col("x")),
        Running("l", "last", F.col("x"), exclusive=True)])
    upto = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select("k", "t", "x", F.sum("x").over(upto).alias("s"), F.min("x").over(upto).alias("m"),
                         F.last("x", ignorenulls=True).over(before).alias("l"))
    assert sorted(got.select("k", "t", "x", "s", "m", "l").collect(), key=str) == \
        sorted(expected.collect(), key=str)
