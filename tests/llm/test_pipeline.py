"""The five stages over small tables and odd rows."""
import pytest

import corpus_pipeline


def test_every_stage_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet").cache()
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        counts[name] = docs.count()
        if name != "tokens":
            assert docs.columns == first.columns
    assert counts["language"] >= 0.9 * first.count()
    assert counts["near duplicates"] <= counts["language"] == counts["language"] and counts["personal data"] == counts["near duplicates"]
    assert counts["tokens"] == counts["mixing"] > 0


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "one two", "en", None, 7), (4, "one two", None, "a", 7)]])
def test_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    docs.collect()


def test_further_columns_survive_whatever_their_names(spark):
    docs = spark.createDataFrame([(k, f"the {k} of all the words in this text and of that", "en", "a", 50) for k in range(30)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    names = ["score", "spans", "col", "copies", "size", "id", "a.b"]
    docs = docs.selectExpr("*", *[f"doc_id * {k} as `{c}`" for k, c in enumerate(names)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, "")
        assert docs.columns == columns, name
    rows = docs.collect()
    assert rows and all(r[c] == r["doc_id"] * k for r in rows for k, c in enumerate(names))


def _rows_moved(node):
    """Rows that the exchanges of a plan that has run wrote, below ``node``."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_moved(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _rows_moved(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_rows_moved(node.children().apply(i)) for i in range(node.children().size()))


def test_texts_without_copies_are_not_moved(spark, tmp_path):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    texts = [" ".join(f"w{i}x{k}" for k in range(9)) for i in range(300)]
    # Ids on both sides of the borders between parts and bytes of the bitmap, and negative ones.
    ids = [*range(-20, 130), *range(32700, 32850)]
    copies = {i + 10**6: t for i, t in zip(ids, texts) if i % 9 == 0}
    rows = [(i, t, "en", "web", len(t)) for i, t in [*zip(ids, texts), *copies.items()]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    spark.conf.set(key, "-1")
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
        assert sorted(r["doc_id"] for r in kept.collect()) == ids
        assert _rows_moved(kept._jdf.queryExecution().executedPlan()) < 0.5 * len(ids)
    finally:
        spark.conf.set(key, before)
