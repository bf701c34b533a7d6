"""Report jobs over the claim stages; each takes ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import ClaimConfig, DEFAULT
from ..operators import exports as exp
from ..operators import imports as imp
from ..operators import reports as rep
from ..sources.tables import SourceTables
from .claim_run import ClaimRun


def _claims(spark, source_dir, cfg, workspace) -> DataFrame:
    return ClaimRun(spark, source_dir, cfg, workspace).claim_lines()


def claim_summary_by_destination(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                                 workspace: str | None = None) -> DataFrame:
    return rep.claim_summary_by_destination(_claims(spark, source_dir, cfg, workspace))


def claim_summary_by_hs_code(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                             workspace: str | None = None) -> DataFrame:
    return rep.claim_summary_by_hs_code(_claims(spark, source_dir, cfg, workspace))


def duplicate_claim_serials(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                            workspace: str | None = None) -> DataFrame:
    return rep.duplicate_claim_serials(_claims(spark, source_dir, cfg, workspace))


def claims_before_import(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                         workspace: str | None = None) -> DataFrame:
    return rep.claims_before_import(_claims(spark, source_dir, cfg, workspace))


def blocked_entry_claims(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                         workspace: str | None = None) -> DataFrame:
    run = ClaimRun(spark, source_dir, cfg, workspace)
    return rep.blocked_entry_claims(run.claim_lines(), imp.blocked_entries(run.src.sku_lines, cfg))


def over_claimed_import_lines(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                              workspace: str | None = None) -> DataFrame:
    run = ClaimRun(spark, source_dir, cfg, workspace)
    return rep.over_claimed_import_lines(run.claim_lines(), imp.entry_unit_quantities(run.src.entry_lines, cfg))


def unmatched_eligible_exports(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                               workspace: str | None = None) -> DataFrame:
    run = ClaimRun(spark, source_dir, cfg, workspace)
    return rep.unmatched_eligible_exports(run.eligible_exports, run.latest_imports(), cfg)


def monthly_exports_by_site(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return rep.monthly_exports_by_site(ClaimRun(spark, source_dir, cfg).enriched, cfg)


def approx_distinct_exported_serials(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return rep.approx_distinct_exported_serials(ClaimRun(spark, source_dir, cfg).enriched, cfg)


def serial_shipment_summary(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    facts = exp.serial_facts(ClaimRun(spark, source_dir, cfg).enriched, summary=True)
    return rep.serial_shipment_summary(facts)


def returns_before_export(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    facts = exp.serial_facts(ClaimRun(spark, source_dir, cfg).enriched, summary=True)
    return rep.returns_before_export(facts, cfg)


def export_value_by_product(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return rep.export_value_by_product(exp.serial_facts(ClaimRun(spark, source_dir, cfg).enriched), cfg)


def _first_intl(spark, source_dir, cfg, with_destination=False) -> DataFrame:
    run = ClaimRun(spark, source_dir, cfg)
    facts = exp.serial_facts(run.enriched, first_foreign=with_destination)
    s = run.src
    prov = exp.inventory_provenance(s.inventory_items, s.po_items, s.factory_pos, cfg)
    return rep.first_international_shipment(facts, prov, with_destination)


def first_international_shipment(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return _first_intl(spark, source_dir, cfg)


def approx_receipt_to_export_quantiles(spark: SparkSession, source_dir: str,
                                       cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return rep.approx_receipt_to_export_quantiles(_first_intl(spark, source_dir, cfg, with_destination=True))


def import_duty_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.import_duty_by_quarter(SourceTables(spark, source_dir).entry_lines)


def top_import_styles(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                      workspace: str | None = None) -> DataFrame:
    return rep.top_import_styles(ClaimRun(spark, source_dir, cfg, workspace).eligible_imports)


def import_unit_price_by_code(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return rep.import_unit_price_by_code(imp.priced_lines(SourceTables(spark, source_dir).entry_lines, cfg))


def approx_import_unit_price_quantiles(spark: SparkSession, source_dir: str,
                                       cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return rep.approx_import_unit_price_quantiles(
        imp.priced_lines(SourceTables(spark, source_dir).entry_lines, cfg))


def hs_code_catalog(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return rep.hs_code_catalog(imp.explode_hs_pairs(SourceTables(spark, source_dir).sku_lines, cfg))


def sku_lines_without_product(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                              workspace: str | None = None) -> DataFrame:
    return rep.sku_lines_without_product(ClaimRun(spark, source_dir, cfg, workspace).sku_map)


def import_lines_without_skus(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                              workspace: str | None = None) -> DataFrame:
    return rep.import_lines_without_skus(ClaimRun(spark, source_dir, cfg, workspace).imports_final)


def serial_region_mismatch(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    t = SourceTables(spark, source_dir)
    matches = exp.match_factory_region(t.inventory_items, t.po_items, t.factory_pos, cfg, with_region=True)
    return rep.serial_region_mismatch(matches, t.factory_pos, cfg)
