"""Physical plans of the main stages: no Python on rows, no pair-producing joins, filters pushed."""

import datetime as dt

import pytest

from dutytrace.config import ClaimConfig, Period
from dutytrace.operators.exports import eligible_exports, lines_of_claimable_units, lines_of_exported_units
from dutytrace.plans import analytics, stages
from dutytrace.plans.claim_run import ClaimRun
from tests.support import diff

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [stages.sku_map, stages.imports_final, stages.eligible_imports,
                                 stages.eligible_exports, stages.claim_lines, stages.serial_history,
                                 stages.latest_imports])
def test_no_python_or_pair_joins(spark, data_root, workspace, job):
    try:
        df = job(spark, f"{data_root}/sf0.001", workspace=workspace)
    except TypeError:
        df = job(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert not [w for w in FORBIDDEN if w in text], text


def test_dispatch_cut_off_reaches_the_scan(spark, data_root):
    text = plan_text(stages.enrich_shipments(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(rdate)" in text or "GreaterThanOrEqual(rdate" in text


def test_only_units_exported_in_the_period_keep_their_history(spark):
    cfg = ClaimConfig(period=Period.quarter(2023, 2), export_lag_days=1)
    at = dt.datetime
    rows = [("s1", at(2020, 1, 1)), ("1", at(2023, 5, 1, 9)), ("s1", at(2024, 1, 1)),  # one unit under both spellings
            ("2", at(2023, 3, 31, 0)), ("3", at(2023, 6, 29, 23)),                     # exported on the first and the last day
            ("4", at(2023, 3, 30, 23)), ("5", at(2023, 6, 30, 0)), (None, at(2023, 5, 1)), ("6", None)]
    df = spark.createDataFrame(rows, "serialnumber string, rdate timestamp")
    found = lines_of_exported_units(df, cfg)
    assert sorted(r.serialnumber for r in found.collect()) == ["1", "2", "3", "s1", "s1"]
    assert found.columns == df.columns


def test_only_units_sent_to_a_claim_country_keep_their_history(spark):
    countries = spark.createDataFrame([("Canada", "CA", 0), ("Chile", "CL", None), ("France", "FR", 0), ("United States", "US", 1)],
                                      "country string, countrycode string, us int")
    rows = [("s1", "shipped", "Canada"), ("1", "returned", "United States"), ("1", None, None), ("1", "returned", "United States"),
            ("2", "pending", "Canada"), ("3", "shipped", "Chile"), ("4", "shipped", "France"), ("5", "shipped", None),
            ("s", "shipped", "Canada"), (None, "shipped", "Canada")]
    df = spark.createDataFrame(rows, "serialnumber string, sstatus string, shippingcountry string")
    found = lines_of_claimable_units(df, countries)
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(rows[:4], key=str)
    assert found.columns == df.columns


def test_exports_of_all_time_need_only_claimable_units_and_one_aggregation(spark, data_root, workspace):
    run = ClaimRun(spark, f"{data_root}/odd", workspace=workspace)
    s, cfg = run.src, run.cfg.with_period(analytics.ALL_TIME)
    exports = lambda enriched, **more: eligible_exports(enriched, s.inventory_items, s.po_items, s.factory_pos, cfg, **more)
    found = exports(run.enriched_claimable, written=lambda units: run.ws.replace(units, "candidates"))
    rows = found.collect()
    assert rows and not diff(rows, exports(run.enriched).collect())
    assert run.enriched_claimable.count() < run.enriched.count()
    assert not [f for f in found.inputFiles() if "shipment" in f]
