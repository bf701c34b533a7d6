"""Claims quarter after quarter, each from what was known when it ended.

Deliveries arrive by quarter and extend the import histories of a workspace. What a
quarter sees follows from dates: an import line counts from its delivery on, and once its
tariff code has been eligible; a unit stands where its last shipment of the quarter left
it. So all quarters come from one pass over the lines and shipments, and nothing that
arrives later changes an earlier quarter.

Give every job the same ``workspace`` to keep the histories, and ``since`` to take in only
deliveries from that quarter on. A repeated delivery replaces its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import ClaimConfig, DEFAULT, quarter_start
from ..operators import claims as clm
from ..operators import exports as exp
from ..operators import imports as imp
from ..operators import refunds as ref
from ..sources.store import BucketedTable, PartitionedTable
from .claim_run import ClaimRun
from .history import ELIGIBLE_HISTORY, IMPORT_HISTORY, import_table

PICKS = "import_picks"
CLAIMS = "claims_by_quarter"
ENTRIES = "entry_store"


class QuarterlyClaims:
    """The claim runs of all quarters over the deliveries in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                 workspace: str | None = None, since: dt.date | None = None):
        self.run = ClaimRun(spark, source_dir, cfg, workspace)
        self.cfg, self.src, self.ws = cfg, self.run.src, self.run.ws
        self.since = since and quarter_start(since)

    def _new(self, df: DataFrame, date: str) -> DataFrame:
        return df if self.since is None else df.where(F.col(date) >= F.lit(self.since))

    def _extend(self, table: PartitionedTable, rows: DataFrame) -> DataFrame:
        """Replace the table's quarters from ``since`` on by ``rows``."""
        table.create_if_absent()
        stored = self._new(table.read_partitioned(), table.part_col).select(table.part_col).distinct()
        table.write_all(rows, [r[0] for r in stored.collect() if r[0]])
        return table.read_partitioned()

    def current_imports(self) -> DataFrame:
        """Take in the deliveries; return the latest import of every master PO and style over time."""
        entries, skus = self._new(self.src.entry_lines, "entry_date"), self._new(self.src.sku_lines, "cleared_customs_date")
        imports = self.ws.replace(imp.delivered_imports(entries, skus, self.src.po_items, self.src.factory_pos, self.cfg), "delivery/imports")
        self._extend(import_table(self.run, IMPORT_HISTORY), imports)
        eligible = self._extend(import_table(self.run, ELIGIBLE_HISTORY), imp.eligible_deliveries(imports, skus, self.cfg))
        # Earlier deliveries are represented by their picks; their import lines aren't read again.
        picks = self.ws.replace(clm.delivery_picks(imports), "delivery/picks")
        table = PartitionedTable(self.run.spark, self.ws.path(PICKS), picks.schema, "delivered", "delivered_quarter")
        return clm.current_imports(self._extend(table, picks).drop("delivered_quarter"), eligible)

    def unit_states(self, enriched: DataFrame | None = None) -> DataFrame:
        """Where each unit that can be claimed in some quarter stood at every quarter's end."""
        enriched = self.run.enriched_claimable if enriched is None else enriched
        return self.ws.replace(exp.serial_quarters(enriched), "unit_states")

    def claims(self, states: DataFrame | None = None) -> DataFrame:
        """The claim lines of every quarter; those from ``since`` on are written anew."""
        states = self.unit_states() if states is None else states
        exports = exp.exports_by_quarter(states, self.src.inventory_items, self.src.po_items, self.src.factory_pos, self.cfg)
        lines = clm.claims_by_quarter(self._new(exports, "quarter"), self.current_imports(), self.cfg)
        lines = self.ws.replace(lines, "delivery/claims")
        table = PartitionedTable(self.run.spark, self.ws.path(CLAIMS), schemas.CLAIM_LINES, "exportdate", "quarter")
        return self._extend(table, lines).select("quarter", *schemas.names(schemas.CLAIM_LINES))


def sequential_claim_runs(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                          workspace: str | None = None, since: dt.date | None = None) -> DataFrame:
    """Claim lines of every quarter, each from its own and earlier deliveries and the shipments known by its end."""
    return QuarterlyClaims(spark, source_dir, cfg, workspace, since).claims()


def latest_import_changes(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                          workspace: str | None = None, since: dt.date | None = None) -> DataFrame:
    """Each delivery's new or replaced latest imports by master PO and style."""
    return clm.import_changes(QuarterlyClaims(spark, source_dir, cfg, workspace, since).current_imports())


def claim_refund_estimate(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                          workspace: str | None = None, rate: float = ref.REFUND_RATE) -> DataFrame:
    """The duty refund of every claim line, from the duty paid on the line it is claimed against."""
    runs = QuarterlyClaims(spark, source_dir, cfg, workspace)
    return ref.claim_refunds(runs.claims(), runs.src.entry_lines, cfg, rate)


def refund_corrections(spark: SparkSession, source_dir: str, corrections: DataFrame, cfg: ClaimConfig = DEFAULT,
                       workspace: str | None = None, rate: float = ref.REFUND_RATE, delivery: str = "corrections") -> DataFrame:
    """Filed claims on entries that customs corrected since, with the refund as filed and as corrected.

    ``corrections`` holds the corrected entries whole. They replace the stored lines of
    these entries; taking in the same ``delivery`` again changes nothing.
    """
    runs = QuarterlyClaims(spark, source_dir, cfg, workspace)
    store = BucketedTable(spark, runs.ws.path(ENTRIES), schemas.ENTRY_LINES, "entry_no")
    if not store.exists():
        store.overwrite(runs.src.entry_lines)
    store.upsert(corrections, delivery)
    return ref.refund_corrections(runs.claims(), runs.src.entry_lines, store.read(), corrections, cfg, rate)


def claims_to_withdraw(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                       workspace: str | None = None, rate: float = ref.REFUND_RATE) -> DataFrame:
    """Claimed units that were shipped again later, so had come back, with the refund at stake."""
    runs = QuarterlyClaims(spark, source_dir, cfg, workspace)
    states = runs.unit_states()
    return ref.claims_to_withdraw(ref.claim_refunds(runs.claims(states), runs.src.entry_lines, cfg, rate), states)


def claim_evidence(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT, workspace: str | None = None) -> DataFrame:
    """The records that prove each claimed unit's identity to customs."""
    runs = QuarterlyClaims(spark, source_dir, cfg, workspace)
    s = runs.src
    shipped = runs.ws.replace(runs.run.enriched_claimable, "evidence/shipped")
    claims = runs.claims(runs.unit_states(shipped))
    received = runs.ws.replace(ref.claimed_inventory(claims, s.inventory_items), "evidence/received")
    provenance = exp.inventory_provenance(received, s.po_items, s.factory_pos, cfg)
    return ref.claim_evidence(claims, received, provenance, s.sku_lines, shipped)
