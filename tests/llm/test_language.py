"""Language identification by accuracy on rows held out from fitting."""
import random

from pyspark.sql import functions as F

from dutytrace.llm import language


def test_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.col("doc_id") % 5 == 0
    found = language.identify(docs.where(held), language.fit(docs.where(~held))).where("lang is not null and n_chars >= 50")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right >= 0.97 * total


def test_seven_languages_and_odd_rows(spark):
    # Invented languages: each draws its syllables from letters of its own.
    rng = random.Random(3)
    letters = ["abcde", "fghij", "klmno", "pqrst", "uvwxy", "äöüßz", "бвгде"]
    text = lambda k: " ".join("".join(rng.choices(letters[k], k=4)) for _ in range(20))
    rows = [(f"l{k}", text(k)) for k in range(7) for _ in range(20)] + [(None, text(1)), ("l1", None), ("l2", ""), ("l2", "b")]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == [f"l{k}" for k in range(7)]
    asked = [(f"l{k}", text(k)) for k in range(7)] * 2 + [("und", None), ("und", ""), ("und", "12 -- !"), ("l0", text(0) * 5000)]
    df = spark.createDataFrame(asked, "want string, text string").withColumn("score", F.lit("clash"))
    found = language.identify(df, model).collect()
    assert all(r["want"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)
    assert [r["ambiguous"] for r in found if r["want"] == "und"] == [True] * 3


def test_nothing_learned(spark):
    df = spark.createDataFrame([("x y z", None), (None, "l1")], "text string, lang string")
    assert {r["lang_pred"] for r in language.identify(df, language.fit(df)).collect()} == {"und"}
    assert language.identify(df.limit(0), language.fit(df.limit(0))).count() == 0


def test_texts_of_two_languages_are_ambiguous_and_clean_ones_are_not(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and n_chars >= 200")
    held = F.col("doc_id") % 5 == 0
    model = language.fit(docs.where(~held))
    clean = docs.where(held).select("text", "lang").collect()
    rng = random.Random(5)
    pairs = [(a["text"], b["text"]) for a, b in (rng.sample(clean, 2) for _ in range(600)) if a["lang"] != b["lang"]]
    mixed = [a[:n] + " " + b[:n] for a, b in pairs for n in [min(len(a), len(b))]]
    flagged = lambda texts: language.identify(spark.createDataFrame([(x,) for x in texts], "text string"), model).where("ambiguous").count() / len(texts)
    assert flagged([r["text"] for r in clean]) <= 0.01
    assert flagged(mixed) >= 0.6
