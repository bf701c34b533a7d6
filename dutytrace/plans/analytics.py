"""Jobs beyond the claim itself: quantity-aware allocation, substitution, fuzzy style matching and
tariff code suggestions. Each takes ``(spark, source_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..config import ClaimConfig, DEFAULT, Period
from ..operators import allocation, exports as exp, imports as imp, matching, suggest
from ..sources.tables import SourceTables
from .claim_run import ClaimRun

ALL_TIME = Period(dt.date(1000, 1, 1), dt.date(9999, 12, 31))


def fifo_import_drawdown(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                         workspace: str | None = None, span: Period = ALL_TIME) -> DataFrame:
    """Allocate every eligible export in ``span``, by default all there are, to import lots, FIFO.

    Lots are the SKU lines of eligible import entries of every quarter; exports are
    taken in export order. A blocked SKU line without an entry number blocks no entry
    here (the claim's SQL ``NOT IN`` rule would block them all).
    """
    return _drawdown(ClaimRun(spark, source_dir, cfg, workspace), span)[2]


def _drawdown(run: ClaimRun, span: Period) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The eligible exports in ``span``, the import lots, and the units allocated to them."""
    src, cfg = run.src, run.cfg
    history = imp.eligible_imports_all(run.imports_final, src.sku_lines, cfg, sql_null_rules=False)
    exports = exp.eligible_exports(run.enriched_claimable, src.inventory_items, src.po_items, src.factory_pos, cfg.with_period(span),
                                   written=lambda units: run.ws.replace(units, f"allocation/candidates_{span.key}"))
    exports = run.ws.replace(exports, f"allocation/exports_{span.key}")
    lots = allocation.import_lots(run.sku_map, history)
    return exports, lots, allocation.fifo_import_drawdown(lots, allocation.export_units(exports))


def substitution_claims(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                        workspace: str | None = None, span: Period = ALL_TIME) -> DataFrame:
    """Exported units without an import of their own, claimed against unused imports of the same tariff subheading."""
    run = ClaimRun(spark, source_dir, cfg, workspace)
    exports, lots, drawn = _drawdown(run, span)
    lots = run.ws.replace(lots, f"allocation/lots_{span.key}")
    drawn = run.ws.replace(drawn, f"allocation/drawn_{span.key}")
    return allocation.substitution_claims(exports, lots, drawn, run.sku_map)


def fuzzy_style_match(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                      workspace: str | None = None) -> DataFrame:
    """Closest received PO style for each SKU style that found no product code."""
    run = ClaimRun(spark, source_dir, cfg, workspace)
    return matching.fuzzy_style_match(run.sku_map, imp.po_product_map(run.src.po_items, run.src.factory_pos, cfg))


def hs_code_suggestion(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Suggested base tariff code for SKU lines delivered without a tariff list."""
    return suggest.hs_code_suggestion(SourceTables(spark, source_dir).sku_lines, cfg)
