"""Every rule's rows on the hand-worked scenario of ``golden``, whose data is made up."""
import tempfile

import pytest

from dutytrace import schemas
from dutytrace.plans import checks, stages
from tests import golden

STYLE = {"M100-US": "AB12-F21SKYBLUE", "M200-MX": "CD34-S22BLACK", "MASON300": "EF56-F22RED"}
# job: columns, rows
EXPECTED = {
    "clean_sku_po": ((0, 2), [("m100-us ", "M100-US"), ("", "M200-MX"), ("MASON300", "MASON300")]),
    "pair_hs_codes": ((0, 1), [("6204.43.4030; 9903.88.15", "6204.43.4030,9903.88.15"), ("6403.91.9045",) * 2, ("6204.43.4030",) * 2]),
    "explode_hs_pairs": ((0, 3, 4), [("N1", "6204434030", "99038815"), ("N2", "6403919045", ""), ("N3", "6204434030", "")]),
    "sku_style_code": ((1,), [(x,) for x in STYLE.values()]),
    "po_style_code": ((0, 1, 2), [(k + 1, f"F{k + 1}", x) for k, x in enumerate(STYLE.values())]),
    "po_product_map": ((0, 1, 2), [(po, x, f"P{k + 1}") for k, (po, x) in enumerate(STYLE.items())]),
    "po_style_conflicts": ((0,), []),
    "classify_tariff_lines": ((0, 1, 2, 5), [
        ("N1", "1", "6204434030", "base"), ("N1", "1", "99038815", "surcharge"), ("N2", "1", "6403919045", "base"),
        ("N3", "1", "6204434030", "base"), ("N4", "10", "4202210000", "base"), ("N4", "2", "4202210000", "base")]),
    "attach_surcharges": ((0, 1, 2, 4, 5), [
        ("N1", "1", "6204434030", "99038815", 0.075), ("N2", "1", "6403919045", None, None), ("N3", "1", "6204434030", None, None),
        ("N4", "10", "4202210000", None, None), ("N4", "2", "4202210000", None, None)]),
    "price_import_lines": ((0, 1, 5, 6, 7, 8), [
        ("N1", "1", 24.0, "PCS", 0.5, 20.0), ("N2", "1", 10.0, "PRS", 0.0, 30.0), ("N3", "1", 5.0, "PCS", 0.75, 20.0),
        ("N4", "10", 0.0, "", 0.0, None), ("N4", "2", 4.0, "", 0.0, 12.5)]),
    "entry_unit_quantities": ((0, 1, 4), [("N1", "1", 24.0), ("N2", "1", 10.0), ("N3", "1", 5.0), ("N4", "10", 0.0), ("N4", "2", 4.0)]),
    "blocked_entries": ((0,), [("N3",)]),
    "match_factory_region": ((0, 4, 5), [(102, "F2", "M200-MX"), (108, "F3", "MASON300"),
                                         *[(n, "F1", "M100-US") for n in (101, 103, 104, 105, 106, 107, 110)]]),
    "inventory_provenance": ((0, 4, 6), [("102", "M200-MX", STYLE["M200-MX"]), ("108", "MASON300", STYLE["MASON300"]),
                                         *[(str(n), "M100-US", STYLE["M100-US"]) for n in (101, 103, 104, 105, 106, 107, 110)]]),
    "latest_imports": ((0, 1, 2, 4, 5), [
        ("N1", "M100-US", STYLE["M100-US"], "6204434030", "99038815"), ("N2", "M200-MX", STYLE["M200-MX"], "6403919045", None),
        ("N3", "MASON300", STYLE["MASON300"], "6204434030", None), ("N4", None, None, "4202210000", None)]),
}


@pytest.fixture(scope="module")
def scenario(spark):
    return golden.write(spark, tempfile.mkdtemp(prefix="golden-"))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_rule(spark, scenario, name):
    columns, rows = EXPECTED[name]
    found = [tuple(r[c] for c in columns) for r in getattr(stages, name)(spark, scenario).collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)


def test_serial_history_numbers_newest_first(spark, scenario):
    found = {(r["serialnumber"], r["customercountrycode"]): r["rn"] for r in stages.serial_history(spark, scenario).collect()}
    assert len(found) == 14 and stages.enrich_shipments(spark, scenario).count() == 14
    assert {k for k, rn in found.items() if rn == 2} == {("s102", "US"), ("s103", "US"), ("s104", "US"), ("s105", "CA")}


def test_sku_lines_are_set_aside_with_their_reason(spark, workspace):
    cases = [
        (("F", "s", "p", "A,B,C1,Red", "PO", 1.0, 1.0, "N1", None, "1.2", 1.0, "1"), None),
        (("F", "s", "p", "A,B,C1,Red", "PO", 1.0, 1.0, None, None, "1.2", 1.0, "1"), "null_entry"),
        (("F", "s", "p", "A,B,C1,Red", "PO", 1.0, 1.0, "N1", None, None, 1.0, "1"), "no_tariff"),
        (("F", "s", "p", "A,B,C1,Red", None, 1.0, 1.0, "N1", None, "1.2", 1.0, "1"), "no_po"),
        (("F", "s", "p", "A,B", "PO", 1.0, 1.0, "N1", None, "1.2", 1.0, "1"), "no_style"),
        (("F", "s", "p", "A,B,C1,Red", "PO", 1.0, 1.0, "N9", None, "1.2", 1.0, "1"), "unknown_entry")]
    source = golden.write(spark, tempfile.mkdtemp(prefix="golden-"))
    spark.createDataFrame([row for row, _ in cases], schemas.SOURCES["sku_lines"]).write.mode("overwrite").parquet(f"{source}/sku_lines.parquet")
    found = checks.sku_line_quarantine(spark, source, workspace=workspace).collect()
    assert sorted((r["reason"] or "" for r in found)) == sorted(reason or "" for _, reason in cases)
