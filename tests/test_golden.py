import tempfile

import pytest

from dutytrace.plans import history, stages
from tests import golden


@pytest.fixture(scope="module")
def scenario(spark):
    return golden.write(spark, tempfile.mkdtemp(prefix="golden-"))


def test_stage_row_counts(spark, scenario, workspace):
    assert stages.sku_map(spark, scenario, workspace=workspace).count() == 3
    assert stages.imports_final(spark, scenario, workspace=workspace).count() == 5
    assert stages.eligible_imports(spark, scenario, workspace=workspace).count() == 4
    assert stages.eligible_exports(spark, scenario, workspace=workspace).count() == 6
    assert stages.claim_lines(spark, scenario, workspace=workspace).count() == 5


def test_imports_final_values(spark, scenario, workspace):
    rows = stages.imports_final(spark, scenario, workspace=workspace).collect()
    got = {(r.entry_no, r.line): (r.hs_code2, r.productcode, r.alliancestylecode, r.other_fees, r.sku_uom,
                                  r.importunitprice) for r in rows}
    assert got == {
        ("N1", "1"): ("99038815", "P1", "AB12-F21SKYBLUE", 0.5, "PCS", 20.0),
        ("N2", "1"): (None, "P2", "CD34-S22BLACK", 0.0, "PRS", 30.0),
        ("N3", "1"): (None, "P3", "EF56-F22RED", 0.75, "PCS", 20.0),
        ("N4", "2"): (None, None, None, 0.0, "", 12.5),
        ("N4", "10"): (None, None, None, 0.0, "", None),
    }


def test_claimed_units_and_entries(spark, scenario, workspace):
    rows = stages.claim_lines(spark, scenario, workspace=workspace).collect()
    assert sorted((r.serialnumber, r.entry_no) for r in rows) == [
        ("s101", "N1"), ("s102", "N2"), ("s103", "N1"), ("s107", "N1"), ("s108", "N3")]
    r = rows[0]
    assert (r.carrier, r.tracking2, r.qty, r.unitofmeasure, r.substituted) == ("Air", "", 1, "PCS", 0)
    assert str(r.pull_date) == "2023-06-30"
    assert all(x.exportprice == 100.0 for x in rows)


def test_eligible_exports_units(spark, scenario, workspace):
    rows = stages.eligible_exports(spark, scenario, workspace=workspace).collect()
    assert sorted(r.serialnumber for r in rows) == ["s101", "s102", "s103", "s107", "s108", "s109"]
    no_provenance = [r for r in rows if r.serialnumber == "s109"][0]
    assert no_provenance.masterfponum is None and no_provenance.firstshipmentcountry_us == 0


def test_import_report_order(spark, scenario, workspace):
    rows = history.import_report(spark, scenario, workspace=workspace).collect()
    assert [(r.entry_no, r.line) for r in rows] == [("N1", "1"), ("N2", "1"), ("N4", "2"), ("N4", "10")]
