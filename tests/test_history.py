import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dutytrace import schemas
from dutytrace.config import ClaimConfig, Period
from dutytrace.plans import history
from dutytrace.sources.store import BucketedTable, PartitionedTable
from tests import golden
from tests.support import bag

D = dt.date


def _rows(spark, dates):
    cols = schemas.names(schemas.IMPORTS_FINAL)
    out = []
    for i, d in enumerate(dates):
        r = dict.fromkeys(cols)
        r.update(entry_no=f"E{i}", line="1", entry_date=d, hs_code="1")
        out.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(out, schemas.IMPORTS_FINAL)


def _dates(table):
    return sorted(r.entry_date or D(1900, 1, 1) for r in table.read().collect())


def test_replace_period_keeps_other_quarters_and_reruns(spark):
    t = PartitionedTable(spark, tempfile.mkdtemp() + "/h", schemas.IMPORTS_FINAL, "entry_date", "entry_quarter")
    t.write_all(_rows(spark, [D(2023, 1, 5), D(2023, 4, 5), D(2023, 7, 5), None]),
                [D(2023, 1, 1), D(2023, 4, 1), D(2023, 7, 1)])
    batch = _rows(spark, [D(2023, 5, 1), D(2023, 6, 30)])
    for _ in range(2):
        t.replace_period(batch, D(2023, 4, 1), D(2023, 7, 1))
        assert _dates(t) == [D(1900, 1, 1), D(2023, 1, 5), D(2023, 5, 1), D(2023, 6, 30), D(2023, 7, 5)]


def test_empty_batch_clears_the_period(spark):
    t = PartitionedTable(spark, tempfile.mkdtemp() + "/h", schemas.IMPORTS_FINAL, "entry_date", "entry_quarter")
    t.write_all(_rows(spark, [D(2023, 4, 5), D(2023, 7, 5)]), [D(2023, 4, 1), D(2023, 7, 1)])
    t.replace_period(_rows(spark, []), D(2023, 4, 1), D(2023, 7, 1))
    assert _dates(t) == [D(2023, 7, 5)]


def test_partial_quarter_survives_a_stop(spark):
    t = PartitionedTable(spark, tempfile.mkdtemp() + "/h", schemas.IMPORTS_FINAL, "entry_date", "entry_quarter")
    t.write_all(_rows(spark, [D(2023, 4, 2), D(2023, 4, 20), D(2023, 6, 1)]), [D(2023, 4, 1)])
    batch = _rows(spark, [D(2023, 4, 25)])
    period = Period(D(2023, 4, 15), D(2023, 5, 15))
    # Stop after staging: the staged copy is complete, then the partition is lost mid-swap.
    stage = f"{t.path}/_staging/{period.key}"
    kept = t.read().where(~((F.col("entry_date") >= F.lit(period.start)) & (F.col("entry_date") < F.lit(period.end))))
    kept.unionByName(batch).write.mode("overwrite").parquet(f"{stage}/entry_quarter=2023-04-01")
    spark.createDataFrame([("staged",)], "state STRING").write.mode("overwrite").parquet(f"{stage}/state_2023-04-01")
    _rows(spark, []).write.mode("overwrite").parquet(f"{t.path}/entry_quarter=2023-04-01")
    t.replace_period(batch, period.start, period.end)
    assert _dates(t) == [D(2023, 4, 2), D(2023, 4, 25), D(2023, 6, 1)]
    t.replace_period(batch, period.start, period.end)
    assert _dates(t) == [D(2023, 4, 2), D(2023, 4, 25), D(2023, 6, 1)]


def test_bucketed_upsert_twice_equals_once(spark):
    t = BucketedTable(spark, tempfile.mkdtemp() + "/e", schemas.IMPORTS_FINAL, "entry_no", buckets=4)
    t.overwrite(_rows(spark, [D(2023, 1, 1)] * 6))
    batch = _rows(spark, [D(2024, 1, 1)] * 2).withColumn("line", F.lit("9"))
    t.upsert(batch, "b1")
    once = bag(t.read().collect())
    t.upsert(batch, "b2")
    assert bag(t.read().collect()) == once
    lines = sorted((r.entry_no, r.line) for r in t.read().collect())
    assert lines == [("E0", "9"), ("E1", "9"), ("E2", "1"), ("E3", "1"), ("E4", "1"), ("E5", "1")]


def test_bucketed_upsert_deletes_keys_without_rows(spark):
    t = BucketedTable(spark, tempfile.mkdtemp() + "/e", schemas.IMPORTS_FINAL, "entry_no", buckets=4)
    t.overwrite(_rows(spark, [D(2023, 1, 1)] * 3))
    t.upsert(_rows(spark, []), "del", keys=spark.createDataFrame([("E1",)], "entry_no string"))
    assert sorted(r.entry_no for r in t.read().collect()) == ["E0", "E2"]


@pytest.fixture(scope="module")
def scenario(spark):
    return golden.write(spark, tempfile.mkdtemp(prefix="golden-"))


def test_claim_file_round_trip_keeps_empty_strings(spark, scenario, workspace):
    rows = history.claim_file_extract(spark, scenario, workspace=workspace).collect()
    assert len(rows) == 5 and all(r.tracking2 == "" for r in rows)
    direct = history.quarterly_claim_run(spark, scenario, workspace=workspace).collect()
    assert bag(rows) == bag(direct)


def test_quarterly_run_rerun_gives_same_tables(spark, scenario, workspace):
    first = bag(history.quarterly_claim_run(spark, scenario, workspace=workspace).collect())
    again = bag(history.quarterly_claim_run(spark, scenario, workspace=workspace).collect())
    assert first == again


def test_claim_backfill_resumes(spark, scenario, workspace):
    cfg = ClaimConfig(as_of=dt.datetime(2024, 1, 1))
    full = bag(history.claim_backfill_quarters(spark, scenario, cfg, workspace=workspace).collect())
    resumed = bag(history.claim_backfill_quarters(spark, scenario, cfg, workspace=workspace).collect())
    fresh = bag(history.claim_backfill_quarters(spark, scenario, cfg, workspace=workspace, resume=False).collect())
    assert full == resumed == fresh
    by_quarter = sorted((r[0], r[9]) for r in full.elements())
    # Unit 106 left on 30 June, so it is exported on 1 July and claimed in the third quarter.
    assert by_quarter == [(D(2023, 4, 1), s) for s in ["s101", "s102", "s103", "s107", "s108"]] + [
        (D(2023, 7, 1), "s106")]


def test_backfill_equals_refreshing_each_quarter(spark, scenario, workspace):
    back = bag(history.import_history_backfill(spark, scenario, workspace=workspace).collect())
    refreshed = None
    for q in [Period.quarter(2023, 2), Period.quarter(2023, 1), Period.quarter(2023, 3)]:
        refreshed = history.refresh_import_history(spark, scenario, ClaimConfig(period=q),
                                                   workspace=f"{workspace}/by_quarter")
    assert bag(refreshed.collect()) == back


def test_merge_treats_null_as_a_key(spark, workspace):
    schema = StructType.fromDDL("k string, v int")
    table = BucketedTable(spark, f"{workspace}/null_keys", schema, "k", buckets=2)
    rows = lambda x: spark.createDataFrame(x, schema)
    table.overwrite(rows([(str(i), i) for i in range(12)]))
    for batch in ("first", "again"):
        table.upsert(rows([(None, 100), ("3", 30)]), batch)
        assert sorted(r.v for r in table.read().collect()) == [0, 1, 2, *range(4, 12), 30, 100]


def test_refresh_after_a_stop_writes_the_new_batch(spark, workspace, monkeypatch):
    schema = StructType.fromDDL("d date, v int")
    table = PartitionedTable(spark, f"{workspace}/stopped", schema, "d", "q")
    day = lambda month: dt.date(2023, month, 5)
    rows = lambda x: spark.createDataFrame(x, schema)
    table.write_all(rows([(day(4), 1), (day(5), 2)]), [dt.date(2023, 4, 1)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(table, "_write_quarter", stop)
        with pytest.raises(RuntimeError):
            table.replace_period(rows([(day(5), 3)]), dt.date(2023, 5, 1), dt.date(2023, 6, 1))
    table.replace_period(rows([(day(5), 4)]), dt.date(2023, 5, 1), dt.date(2023, 6, 1))
    assert sorted(r.v for r in table.read().collect()) == [1, 4]
