"""Data checks on the delivered tables; each takes ``(spark, source_dir)``.

Quarantine jobs write the clean rows and the set-aside rows (with their reason) as
two tables of the job's workspace and log the count per reason.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ClaimConfig, DEFAULT
from ..operators import quality as qa
from ..sources.store import Workspace
from ..sources.tables import SourceTables
from .claim_run import ClaimRun

log = logging.getLogger(__name__)


def write_quarantine(spark: SparkSession, source_dir: str, tagged: DataFrame, name: str,
                     workspace: str | None = None) -> DataFrame:
    """Write clean and quarantined rows of a tagged table; return all rows as written."""
    ws = Workspace.for_source(spark, source_dir, workspace)
    stored = ws.replace(tagged, f"checks/{name}_tagged")
    ws.replace(stored.where(F.col("reason").isNull()).drop("reason"), f"checks/{name}_clean")
    ws.replace(stored.where(F.col("reason").isNotNull()), f"checks/{name}_quarantine")
    counts = {r["reason"]: r["rows"] for r in qa.reason_counts(stored).collect()}
    log.info("%s rows per reason: %s", name, counts)
    return stored


def shipment_line_quarantine(spark: SparkSession, source_dir: str, workspace: str | None = None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    tagged = qa.shipment_line_quarantine(t.shipment_lines, t.shipments, t.sales_orders, t.countries, t.products)
    return write_quarantine(spark, source_dir, tagged, "shipment_lines", workspace)


def entry_line_quarantine(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                          workspace: str | None = None) -> DataFrame:
    tagged = qa.entry_line_quarantine(SourceTables(spark, source_dir).entry_lines, cfg)
    return write_quarantine(spark, source_dir, tagged, "entry_lines", workspace)


def sku_line_quarantine(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                        workspace: str | None = None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    tagged = qa.sku_line_quarantine(t.sku_lines, t.entry_lines, cfg)
    return write_quarantine(spark, source_dir, tagged, "sku_lines", workspace)


def shipment_line_dedup(spark: SparkSession, source_dir: str, workspace: str | None = None) -> DataFrame:
    """Distinct shipment lines with their copy counts, written as a table."""
    ws = Workspace.for_source(spark, source_dir, workspace)
    return ws.replace(qa.shipment_line_dedup(SourceTables(spark, source_dir).shipment_lines),
                      "checks/shipment_lines_dedup")


def country_mapping_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return qa.country_mapping_gaps(t.shipment_lines, t.countries)


def product_code_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return qa.product_code_gaps(t.shipment_lines, t.products)


def orphan_shipment_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return qa.orphan_shipment_lines(t.shipment_lines, t.shipments, t.sales_orders)


def inventory_without_po(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return qa.inventory_without_po(t.inventory_items, t.po_items)


def serial_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.serial_key_collisions(SourceTables(spark, source_dir).shipment_lines)


def staged_row_counts(spark: SparkSession, source_dir: str, workspace: str | None = None) -> DataFrame:
    """Stage both delivered tables and reconcile them with the sources; fail on a mismatch."""
    run = ClaimRun(spark, source_dir, workspace=workspace)
    src = run.src
    counts = qa.staged_row_counts(
        {"sku_lines": src.sku_lines, "entry_lines": src.entry_lines},
        {"sku_lines": run.staged_sku_lines, "entry_lines": run.staged_entry_lines},
        {"sku_lines": "quantity", "entry_lines": "entered_value"})
    rows = counts.collect()
    bad = [r["source"] for r in rows if not r["ok"]]
    if bad:
        raise RuntimeError(f"staging lost or added rows for: {', '.join(bad)}")
    return spark.createDataFrame(rows, counts.schema)
