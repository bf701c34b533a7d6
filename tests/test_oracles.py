"""Each job against its reference SQL run in DuckDB over the same tables.

Runs on the smallest tables and on the odd ones (NULLs, repeated rows and keys).
"""

import tempfile

import pyarrow as pa
import pytest

from dutytrace.operators import quality_sql, reports_sql
from dutytrace.plans import checks, reports, stages
from tests.support import diff, duck

CASES = {
    "claim_summary_by_destination": (reports.claim_summary_by_destination,
                                     reports_sql.CLAIM_SUMMARY_BY_DESTINATION_SQL),
    "claim_summary_by_hs_code": (reports.claim_summary_by_hs_code, reports_sql.CLAIM_SUMMARY_BY_HS_CODE_SQL),
    "duplicate_claim_serials": (reports.duplicate_claim_serials, reports_sql.DUPLICATE_CLAIM_SERIALS_SQL),
    "claims_before_import": (reports.claims_before_import, reports_sql.CLAIMS_BEFORE_IMPORT_SQL),
    "blocked_entry_claims": (reports.blocked_entry_claims, reports_sql.BLOCKED_ENTRY_CLAIMS_SQL),
    "over_claimed_import_lines": (reports.over_claimed_import_lines, reports_sql.OVER_CLAIMED_IMPORT_LINES_SQL),
    "unmatched_eligible_exports": (reports.unmatched_eligible_exports,
                                   reports_sql.UNMATCHED_ELIGIBLE_EXPORTS_SQL),
    "monthly_exports_by_site": (reports.monthly_exports_by_site, reports_sql.MONTHLY_EXPORTS_BY_SITE_SQL),
    "serial_shipment_summary": (reports.serial_shipment_summary, reports_sql.SERIAL_SHIPMENT_SUMMARY_SQL),
    "returns_before_export": (reports.returns_before_export, reports_sql.RETURNS_BEFORE_EXPORT_SQL),
    "export_value_by_product": (reports.export_value_by_product, reports_sql.EXPORT_VALUE_BY_PRODUCT_SQL),
    "first_international_shipment": (reports.first_international_shipment,
                                     reports_sql.FIRST_INTERNATIONAL_SHIPMENT_SQL),
    "import_duty_by_quarter": (reports.import_duty_by_quarter, reports_sql.IMPORT_DUTY_BY_QUARTER_SQL),
    "top_import_styles": (reports.top_import_styles, reports_sql.TOP_IMPORT_STYLES_SQL),
    "import_unit_price_by_code": (reports.import_unit_price_by_code, reports_sql.IMPORT_UNIT_PRICE_BY_CODE_SQL),
    "hs_code_catalog": (reports.hs_code_catalog, reports_sql.HS_CODE_CATALOG_SQL),
    "sku_lines_without_product": (reports.sku_lines_without_product, reports_sql.SKU_LINES_WITHOUT_PRODUCT_SQL),
    "import_lines_without_skus": (reports.import_lines_without_skus, reports_sql.IMPORT_LINES_WITHOUT_SKUS_SQL),
    "serial_region_mismatch": (reports.serial_region_mismatch, reports_sql.SERIAL_REGION_MISMATCH_SQL),
    "shipment_line_quarantine": (checks.shipment_line_quarantine, quality_sql.SHIPMENT_LINE_QUARANTINE_SQL),
    "entry_line_quarantine": (checks.entry_line_quarantine, quality_sql.ENTRY_LINE_QUARANTINE_SQL),
    "shipment_line_dedup": (checks.shipment_line_dedup, quality_sql.SHIPMENT_LINE_DEDUP_SQL),
    "country_mapping_gaps": (checks.country_mapping_gaps, quality_sql.COUNTRY_MAPPING_GAPS_SQL),
    "product_code_gaps": (checks.product_code_gaps, quality_sql.PRODUCT_CODE_GAPS_SQL),
    "orphan_shipment_lines": (checks.orphan_shipment_lines, quality_sql.ORPHAN_SHIPMENT_LINES_SQL),
    "inventory_without_po": (checks.inventory_without_po, quality_sql.INVENTORY_WITHOUT_PO_SQL),
    "serial_key_collisions": (checks.serial_key_collisions, quality_sql.SERIAL_KEY_COLLISIONS_SQL),
    "staged_row_counts": (checks.staged_row_counts, quality_sql.STAGED_ROW_COUNTS_SQL),
}

# Jobs whose results the reports start from; tests of their own rules are in test_scenario_rules.py.
RESULTS = ("claim_lines", "eligible_exports", "eligible_imports", "imports_final", "latest_imports", "sku_map", "blocked_entries",
           "entry_unit_quantities", "serial_history", "inventory_provenance", "match_factory_region")


def _run(job, spark, source, workspace):
    try:
        return job(spark, source, workspace=workspace)
    except TypeError:
        return job(spark, source)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def known(request, spark, data_root):
    """A folder of tables, and a database with them and the results that reports start from."""
    source = f"{data_root}/{request.param}"
    con = duck(source)
    for name in RESULTS:
        table = _run(getattr(stages, name), spark, source, tempfile.mkdtemp()).toArrow()
        plain = [pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type for f in table.schema]
        con.register(name, table.cast(pa.schema(list(zip(table.column_names, plain)))))
    return source, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, known, workspace, name):
    source, con = known
    job, sql = CASES[name]
    rows = _run(job, spark, source, workspace).collect()
    ref = con.execute(sql).fetchall()
    assert not diff(rows, ref), diff(rows, ref)
