"""One job per stage of the claim, each runnable on its own.

Every function reads the source tables under ``source_dir`` and returns the stage's
rows. Stages that a filer keeps are written to the job's workspace (see
``sources.store``), replacing an earlier copy, and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..config import ClaimConfig, DEFAULT
from ..functions import keys as K
from ..operators import claims as clm
from ..operators import exports as exp
from ..operators import imports as imp
from ..sources.store import Workspace
from ..sources.tables import SourceTables, read_delivered_text
from .claim_run import ClaimRun


def stage_sku_lines(spark: SparkSession, source_dir: str, workspace: str | None = None) -> DataFrame:
    """The broker's SKU detail as a typed staging table with a stable row id."""
    return ClaimRun(spark, source_dir, workspace=workspace).staged_sku_lines


def sku_file_intake(spark: SparkSession, path: str, workspace: str) -> DataFrame:
    """The broker's SKU detail from a delivered text file, staged with its cleaned PO numbers.

    A blank PO field is recovered from the SKU text. The staging table replaces any earlier one.
    """
    rows = read_delivered_text(spark, path, schemas.SKU_LINES)
    return Workspace(spark, workspace).replace(rows.withColumn("po_clean", K.sku_po()), "staging/sku_file")


def stage_entry_lines(spark: SparkSession, source_dir: str, workspace: str | None = None) -> DataFrame:
    """The customs entry report as a typed staging table with a stable row id."""
    return ClaimRun(spark, source_dir, workspace=workspace).staged_entry_lines


def sku_map(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
            workspace: str | None = None) -> DataFrame:
    """Cleaned SKU lines per tariff pair with master PO and product; written."""
    return ClaimRun(spark, source_dir, cfg, workspace).sku_map


def imports_final(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                  workspace: str | None = None) -> DataFrame:
    """Priced import lines with surcharges and SKU detail over all dates; written."""
    return ClaimRun(spark, source_dir, cfg, workspace).imports_final


def eligible_imports(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                     workspace: str | None = None) -> DataFrame:
    """The period's import lines of entries without blocked vendors."""
    return ClaimRun(spark, source_dir, cfg, workspace).eligible_imports


def eligible_exports(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                     workspace: str | None = None) -> DataFrame:
    """Units whose latest shipment is a qualifying export in the period; written."""
    return ClaimRun(spark, source_dir, cfg, workspace).eligible_exports


def claim_lines(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                workspace: str | None = None) -> DataFrame:
    """Claim lines of the period against the latest eligible imports; written.

    With no stored history the import history is ``imports_final`` and the eligible
    history is the period's ``eligible_imports``.
    """
    return ClaimRun(spark, source_dir, cfg, workspace).claim_lines()


def latest_imports(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                   workspace: str | None = None) -> DataFrame:
    """Newest import line per master PO and style among eligible tariff codes."""
    return ClaimRun(spark, source_dir, cfg, workspace).latest_imports()


# ---------------------------------------------------------------- single operators

def clean_sku_po(spark: SparkSession, source_dir: str) -> DataFrame:
    return imp.clean_sku_po(SourceTables(spark, source_dir).sku_lines)


def pair_hs_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return imp.pair_hs_codes(SourceTables(spark, source_dir).sku_lines)


def explode_hs_pairs(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return imp.explode_hs_pairs(SourceTables(spark, source_dir).sku_lines, cfg)


def sku_style_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return imp.sku_style_code(SourceTables(spark, source_dir).sku_lines)


def po_style_code(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return imp.po_style_code(t.po_items, t.factory_pos)


def po_product_map(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return imp.po_product_map(t.po_items, t.factory_pos, cfg)


def po_style_conflicts(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return imp.po_style_conflicts(t.po_items, t.factory_pos, cfg)


def classify_tariff_lines(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return imp.classify_tariff_lines(SourceTables(spark, source_dir).entry_lines, cfg)


def attach_surcharges(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return imp.attach_surcharges(SourceTables(spark, source_dir).entry_lines, cfg).select(
        "entry_no", "line", "hs_code", "adv_rate", "hs_code2", "adv_rate2", "quantity_1", "unit_1",
        "entered_value", "import_date")


def price_import_lines(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return imp.price_import_lines(SourceTables(spark, source_dir).entry_lines, cfg)


def entry_unit_quantities(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return imp.entry_unit_quantities(SourceTables(spark, source_dir).entry_lines, cfg)


def blocked_entries(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return imp.blocked_entries(SourceTables(spark, source_dir).sku_lines, cfg)


def enrich_shipments(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return ClaimRun(spark, source_dir, cfg).enriched


def serial_history(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return exp.serial_history(ClaimRun(spark, source_dir, cfg).enriched)


def match_factory_region(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return exp.match_factory_region(t.inventory_items, t.po_items, t.factory_pos, cfg)


def inventory_provenance(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return exp.inventory_provenance(t.inventory_items, t.po_items, t.factory_pos, cfg)


def export_outcomes(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Whether each shipment to a claim country can be claimed, or the first rule that excludes it."""
    return exp.export_outcomes(serial_history(spark, source_dir, cfg), inventory_provenance(spark, source_dir, cfg), cfg)
