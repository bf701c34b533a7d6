"""Quarterly runs against the single-period jobs, one quarter at a time, and refunds on worked rows."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutytrace import schemas
from dutytrace.config import ClaimConfig, Period, add_months, quarters_between
from dutytrace.functions import keys as K
from dutytrace.operators import claims as clm
from dutytrace.operators import exports as exp
from dutytrace.operators import imports as imp
from dutytrace.operators import refunds as ref
from dutytrace.plans import quarters, stages
from dutytrace.sources.tables import SourceTables, with_row_id
from tests.support import diff

D = dt.date
# The quarters with most claims; earlier ones only add to the histories.
FIRST_CLAIMS = D(2023, 1, 1)


def one_by_one(spark, source):
    """Each quarter's claims by the single-period operators, from its delivery and all before it."""
    s = SourceTables(spark, source)
    imports, eligible, out = [], [], []
    for q in quarters_between(D(2020, 4, 1), D(2024, 1, 1)):
        cfg = ClaimConfig(period=Period(q, add_months(q, 3)))
        arrived = lambda df, c: df.where((F.col(c) >= F.lit(q)) & (F.col(c) < F.lit(cfg.period.end)))
        skus = arrived(s.sku_lines, "cleared_customs_date")
        rows = imp.imports_final(arrived(s.entry_lines, "entry_date"), imp.sku_map(with_row_id(skus), s.po_items, s.factory_pos, cfg), cfg)
        imports.append(spark.createDataFrame(rows.collect(), rows.schema))
        kept = imp.eligible_imports(imports[-1], skus, cfg)
        eligible.append(spark.createDataFrame(kept.collect(), kept.schema))
        if q < FIRST_CLAIMS:
            continue
        lines = s.shipment_lines.where(F.col("rdate") < F.lit(cfg.period.end))
        enriched = exp.enrich_shipments(lines, s.shipments, s.sales_orders, s.site_flags, s.countries, s.products, cfg)
        exports = exp.eligible_exports(enriched, s.inventory_items, s.po_items, s.factory_pos, cfg)
        latest = clm.latest_imports(reduce(DataFrame.union, imports), reduce(DataFrame.union, eligible))
        out += clm.claim_lines(exports, latest, cfg).select(F.lit(q).alias("quarter"), "*").collect()
    return out


def test_quarters_in_one_pass_equal_runs_one_by_one(spark, data_root, workspace):
    source = f"{data_root}/odd"
    found = quarters.sequential_claim_runs(spark, source, workspace=workspace)
    rows = found.where(F.col("quarter") >= F.lit(FIRST_CLAIMS)).collect()
    expected = one_by_one(spark, source)
    assert expected and not diff(rows, expected), diff(rows, expected)
    # An export matches imports of earlier deliveries.
    assert any(r["import_date"] < r["quarter"] - dt.timedelta(days=40) for r in rows)
    every = found.collect()
    again = quarters.sequential_claim_runs(spark, source, workspace=workspace, since=D(2023, 8, 1)).collect()
    assert not diff(again, every), diff(again, every)


def test_last_import_changes_are_the_latest_imports(spark, data_root, workspace):
    source = f"{data_root}/odd"
    runs = quarters.QuarterlyClaims(spark, source, workspace=workspace)
    current = runs.current_imports()
    history, eligible = (spark.read.schema(schemas.IMPORTS_FINAL).parquet(f"{workspace}/{t}") for t in ("import_history", "eligible_import_history"))
    columns = clm.LATEST_IMPORT_COLUMNS
    latest = clm.latest_imports(history, eligible).select(*columns).collect()
    assert latest and not diff(current.where("until is null").select(*columns).collect(), latest)
    changes = clm.import_changes(current)
    assert changes.groupBy("quarter", "po_numbers", "alliancestylecode").count().where("count > 1").isEmpty()
    before = changes.collect()
    again = quarters.latest_import_changes(spark, source, workspace=workspace, since=D(2023, 10, 1)).collect()
    assert not diff(again, before)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_eligible_outcomes_are_the_eligible_exports(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    outcomes = stages.export_outcomes(spark, source)
    units = [r[0] for r in outcomes.where("outcome = 'eligible'").select("serialnumber").collect()]
    eligible = stages.eligible_exports(spark, source, ClaimConfig(period=Period(D(2000, 1, 1), D(2100, 1, 1))))
    assert sorted(units) == sorted(r[0] for r in eligible.select("serialnumber").distinct().collect())


def entries(spark, rows):
    names = ["entry_no", "line", "tariff_no", "duty", "quantity_1", "unit_1"]
    full = [tuple(dict(zip(names, r)).get(c) for c in schemas.names(schemas.ENTRY_LINES)) for r in rows]
    return spark.createDataFrame(full, schemas.ENTRY_LINES)


def test_duty_is_shared_out_over_pieces(spark):
    rows = [
        ("E1", "1", "A", 10.0, 2.0, "DOZ"), ("E1", "1", "A", 8.0, 1.0, "DOZ"),  # repeated: 10.0 over 24 pieces
        ("E1", "1", "99038803", 5.0, None, None), ("E1", "1", "99038803", 5.0, None, None), ("E1", "1", "99038815", 1.0, None, None),
        ("E1", "2", "A", None, 8.0, "NO"), ("E1", "2", "99038809", 70.0, None, None),
        ("E1", "3", "A", 90.0, 5.0, "KG"), ("E1", "3", "99038803", 90.0, None, None),  # not counted in pieces
        ("E1", "1", "B", 3.0, 1.0, "PRS"),
        ("E2", "1", "A", 9.0, 0.01, "DOZ"),  # rounds to no pieces
    ]
    found = {(r["entry_no"], r["hs_code"]): r["unit_duty"] for r in ref.unit_duties(entries(spark, rows)).collect()}
    assert found == {("E1", "A"): (10 + 5 + 1) / 32, ("E1", "B"): 3 + 5 + 1}
    claims = spark.createDataFrame([(D(2023, 4, 1), "s1", e, "A", None, 1) for e in ("E1", "E1", "E2")],
                                   "quarter date, serialnumber string, entry_no string, hs_code string, hs_code2 string, qty int")
    refunds = [r["refund"] for r in ref.claim_refunds(claims, entries(spark, rows), rate=0.5).collect()]
    assert sorted(refunds, key=str) == [0.25, 0.25, None]


def test_a_lifted_surcharge_lowers_the_refund_of_filed_claims(spark):
    filed = entries(spark, [("E1", "1", "A", 10.0, 5.0, "NO"), ("E1", "1", "99038815", 5.0, None, None), ("E2", "1", "A", 4.0, 2.0, "NO"), ("E3", "1", "A", 4.0, 2.0, "KG")])
    corrected = filed.where("tariff_no <> '99038815'")
    claims = spark.createDataFrame([(D(2023, 4, 1), "s1", e, "A", 1) for e in ("E1", "E1", "E2", "E3")],
                                   "quarter date, serialnumber string, entry_no string, hs_code string, qty int")
    found = ref.refund_corrections(claims, filed, corrected, corrected.where("entry_no <> 'E2'"), rate=1.0).collect()
    assert sorted((r["entry_no"], r["filed_refund"], r["corrected_refund"]) for r in found) == [("E1", 3.0, 2.0), ("E1", 3.0, 2.0), ("E3", None, None)]


def test_corrections_taken_in_twice_count_once(spark, data_root, workspace):
    source = f"{data_root}/odd"
    lines = SourceTables(spark, source).entry_lines
    claimed = [r[0] for r in quarters.sequential_claim_runs(spark, source, workspace=workspace).select("entry_no").collect()]
    again = lines.where(F.col("entry_no").isin(sorted(set(claimed)))).withColumn("duty", F.col("duty") * 2)
    first = quarters.refund_corrections(spark, source, again, workspace=workspace).collect()
    assert len(first) == len(claimed) > 0
    assert all(r["corrected_refund"] == (r["filed_refund"] and pytest.approx(2 * r["filed_refund"])) for r in first)
    assert not diff(quarters.refund_corrections(spark, source, again, workspace=workspace).collect(), first)


def test_a_unit_claimed_twice_can_be_withdrawn_twice(spark):
    refunds = spark.createDataFrame(
        [(D(2022, 1, 1), "s1", "E2", 2.0), (D(2022, 1, 1), "s1", "E1", None), (D(2022, 1, 1), "s1", "E1", 1.0), (D(2022, 7, 1), "s1", "E3", None),
         (D(2022, 1, 1), "s2", "E1", 4.0)], "quarter date, serialnumber string, entry_no string, refund double")
    at = lambda m, d: dt.datetime(2022, m, d)
    states = spark.createDataFrame([("1", D(2022, 1, 1), at(2, 1)), ("1", D(2022, 7, 1), at(7, 5)), ("1", D(2022, 10, 1), at(11, 2)), ("2", D(2022, 1, 1), at(3, 31))],
                                   "serialnumber_join string, dispatched date, first_dispatch timestamp_ntz")
    found = sorted(tuple(r) for r in ref.claims_to_withdraw(refunds, states).collect())
    assert found == [(D(2022, 1, 1), "s1", ["E1", "E2"], 3.0, at(7, 5), D(2022, 7, 1)), (D(2022, 7, 1), "s1", ["E3"], None, at(11, 2), None)]


def test_evidence_ignores_repeated_rows(spark, data_root, workspace):
    source = f"{data_root}/odd"
    s = SourceTables(spark, source)
    claims = quarters.sequential_claim_runs(spark, source, workspace=workspace)
    provenance = exp.inventory_provenance(s.inventory_items, s.po_items, s.factory_pos)
    enriched = stages.enrich_shipments(spark, source)
    plain = ref.claim_evidence(claims, s.inventory_items, provenance, s.sku_lines, enriched).collect()
    double = lambda df: df.union(df)
    assert not diff(ref.claim_evidence(*map(double, (claims, s.inventory_items, provenance, s.sku_lines, enriched))).collect(), plain)
    row = next(r for r in plain if r["dispatches"] and r["flex_ids"])
    lines = s.sku_lines.where((F.col("entry_number") == row["entry_no"]) & F.col("flex_id").isin(row["flex_ids"]))
    styles = {r[0] for r in claims.where((F.col("serialnumber") == row["serialnumber"]) & (F.col("entry_no") == row["entry_no"])).select("alliancestylecode").collect()}
    assert styles & {r[0] for r in lines.select(K.sku_style("sku")).collect()}
    assert row["dispatches"] == sorted(set(row["dispatches"])) and row["dispatches"][-1].date() + dt.timedelta(days=1) == row["exportdate"]


def test_states_are_kept_for_units_that_can_be_claimed_alone(spark, data_root, workspace):
    runs = quarters.QuarterlyClaims(spark, f"{data_root}/odd", workspace=workspace)
    every = exp.serial_quarters(runs.run.enriched).collect()
    found = runs.unit_states().collect()
    units = {r["serialnumber_join"] for r in found}
    assert units and not diff(found, [r for r in every if r["serialnumber_join"] in units])
    left_out = [r["latest"] for r in every if r["serialnumber_join"] not in units]
    assert left_out and not [r for r in left_out if r["sstatus"] == "shipped" and r["us"] == 0 and r["customercountrycode"] in ("CA", "CL", "MX")]


def test_evidence_reads_only_records_of_units_that_can_be_claimed(spark, data_root, workspace):
    source = f"{data_root}/odd"
    found = quarters.claim_evidence(spark, source, workspace=workspace)
    assert not [f for f in found.inputFiles() if "/inventory_items" in f or "/shipment" in f]
    s = SourceTables(spark, source)
    provenance = exp.inventory_provenance(s.inventory_items, s.po_items, s.factory_pos)
    claims = quarters.sequential_claim_runs(spark, source, workspace=f"{workspace}/again")
    whole = ref.claim_evidence(claims, s.inventory_items, provenance, s.sku_lines, stages.enrich_shipments(spark, source)).collect()
    assert whole and not diff(found.collect(), whole)


def test_first_shipments_of_one_time_go_by_the_whole_row(spark):
    at = dt.datetime(2023, 2, 1)
    rows = [dict(serialnumber_join=unit, invoice=invoice, us=us, productcode=product, shipmentid=7, rdate=at, dispatchdate=at.date())
            for unit, invoice, us, product in [("1", "B", 0, "a"), ("1", "A", 1, "b"), ("1", "A", None, "c"), ("2", "A", 0, "b"), ("2", "A", 1, "a"), (None, "A", 1, None)]]
    enriched = spark.createDataFrame([tuple(r.get(c) for c in exp.ENRICHED) for r in rows], schemas.ENRICHED_SHIPMENTS)
    first = lambda df: sorted(((r[0], r[1]) for r in df.select("serialnumber_join", "firstshipmentcountry_us").collect()), key=str)
    assert first(exp.serial_quarters(enriched)) == first(exp.serial_facts(enriched)) == [("1", None), ("2", 0), (None, 1)]


def test_two_runs_can_be_read_at_once(spark, data_root):
    first = stages.claim_lines(spark, f"{data_root}/odd")
    stages.claim_lines(spark, f"{data_root}/odd", ClaimConfig(period=Period(D(2022, 1, 1), D(2022, 2, 1))))
    assert first.count() == stages.claim_lines(spark, f"{data_root}/odd").count()
