"""The quarterly drawback job, stage by stage.

``ClaimRun`` reads the source tables once per stage and writes the stage tables a
filer keeps (staging, SKU map, imports, eligible import history, eligible exports,
claim lines). Every write replaces its target whole, or whole quarters of the
history, so a run that stops and is started again leaves the same tables as an
uninterrupted run. Written tables also cut the lineage: a lost executor costs at
most the stage it was working on.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ClaimConfig, DEFAULT
from ..operators import claims as clm
from ..operators import exports as exp
from ..operators import imports as imp
from ..sources.store import Workspace
from ..sources.tables import CSV_OPTIONS, SourceTables, with_row_id

log = logging.getLogger(__name__)


class ClaimRun:
    """Stages of one claim run over the tables in ``source_root``."""

    def __init__(self, spark: SparkSession, source_root: str, cfg: ClaimConfig = DEFAULT,
                 workspace: str | None = None, source_format: str = "parquet",
                 source_suffix: str = ".parquet", stage_entries: bool = False):
        self.spark = spark
        self.stage_entries = stage_entries
        self.cfg = cfg
        self.src = SourceTables(spark, source_root, source_suffix, source_format)
        self.ws = Workspace.for_source(spark, source_root, workspace)

    # ------------------------------------------------------------ staging
    def stage(self, name: str) -> DataFrame:
        """Typed copy of a delivered table with a surrogate ``id``, replacing any earlier one."""
        staged = self.ws.replace(with_row_id(self.src.table(name)), f"staging/{name}")
        log.info("staged %s: %d rows", name, staged.count())
        return staged

    @cached_property
    def staged_sku_lines(self) -> DataFrame:
        return self.stage("sku_lines")

    @cached_property
    def staged_entry_lines(self) -> DataFrame:
        return self.stage("entry_lines")

    # ------------------------------------------------------------ imports
    @cached_property
    def sku_map(self) -> DataFrame:
        df = imp.sku_map(self.staged_sku_lines, self.src.po_items, self.src.factory_pos, self.cfg)
        return self.ws.replace(df, "sku_map")

    @cached_property
    def imports_final(self) -> DataFrame:
        entry_lines = self.staged_entry_lines.drop("id") if self.stage_entries else self.src.entry_lines
        df = imp.imports_final(entry_lines, self.sku_map, self.cfg)
        return self.ws.replace(df, "imports_final")

    @cached_property
    def eligible_imports(self) -> DataFrame:
        return imp.eligible_imports(self.imports_final, self.src.sku_lines, self.cfg)

    # ------------------------------------------------------------ exports
    @cached_property
    def enriched(self) -> DataFrame:
        return self._enriched(self.src.shipment_lines)

    @cached_property
    def enriched_claimable(self) -> DataFrame:
        """``enriched`` with the history of the units that can be claimed in some period."""
        return self._enriched(exp.lines_of_claimable_units(self.src.shipment_lines, self.src.countries, self.cfg))

    def _enriched(self, shipment_lines: DataFrame) -> DataFrame:
        s = self.src
        return exp.enrich_shipments(shipment_lines, s.shipments, s.sales_orders, s.site_flags,
                                    s.countries, s.products, self.cfg)

    @cached_property
    def eligible_exports(self) -> DataFrame:
        s = self.src
        units = self._enriched(exp.lines_of_exported_units(s.shipment_lines, self.cfg))
        df = exp.eligible_exports(units, s.inventory_items, s.po_items, s.factory_pos, self.cfg)
        return self.ws.replace(df, "eligible_exports")

    # ------------------------------------------------------------ claims
    def latest_imports(self, import_history: DataFrame | None = None,
                       eligible_history: DataFrame | None = None) -> DataFrame:
        hist = self.imports_final if import_history is None else import_history
        elig = self.eligible_imports if eligible_history is None else eligible_history
        return clm.latest_imports(hist, elig)

    def claim_lines(self, import_history: DataFrame | None = None,
                    eligible_history: DataFrame | None = None, write: bool = True) -> DataFrame:
        df = clm.claim_lines(self.eligible_exports, self.latest_imports(import_history, eligible_history),
                             self.cfg)
        return self.ws.replace(df, "claim_lines") if write else df

    # ------------------------------------------------------------ extracts
    def extract(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as a folder of header-delimited files, replacing an earlier one.

        NULL is written as ``\\N`` and the empty string as ``""`` so that both survive.
        Part files follow the DataFrame's partition order, so a sorted DataFrame reads
        back in order when the files are taken by name.
        """
        path = self.ws.path(f"extracts/{name}")
        (df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""')
         .option("quoteAll", "false").csv(path))
        return path

    def read_extract(self, path: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
