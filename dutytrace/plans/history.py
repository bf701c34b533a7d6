"""Jobs that keep histories: the eligible import history, backfills, merges and reruns.

Histories are written to the job's workspace (``sources.store``). Each job replaces
whole quarters, whole buckets or whole tables, so rerunning it, or restarting it
after a stop, leaves the same rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import ClaimConfig, DEFAULT, Period, quarters_between
from ..operators import claims as clm
from ..operators import exports as exp
from ..operators import imports as imp
from ..sources.store import BucketedTable, PartitionedTable, Workspace, with_partition
from ..sources.tables import SourceTables
from .claim_run import ClaimRun

log = logging.getLogger(__name__)


# Every job that keeps a history in a workspace uses these two.
IMPORT_HISTORY = "import_history"
ELIGIBLE_HISTORY = "eligible_import_history"


def import_table(run: ClaimRun, name: str) -> PartitionedTable:
    return PartitionedTable(run.spark, run.ws.path(name), schemas.IMPORTS_FINAL, "entry_date", "entry_quarter")


def refresh_import_history(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                           workspace: str | None = None) -> DataFrame:
    """Swap the period's rows of the eligible import history for this run's rows.

    The history is created empty if absent and stored partitioned by entry quarter;
    rows outside the period (and rows without an entry date) are kept.
    """
    run = ClaimRun(spark, source_dir, cfg, workspace)
    table = import_table(run, ELIGIBLE_HISTORY)
    table.replace_period(run.eligible_imports, cfg.period.start, cfg.period.end)
    return table.read()


def import_report(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                  workspace: str | None = None) -> DataFrame:
    """The period's eligible import history in report order, also written as a file folder."""
    run = ClaimRun(spark, source_dir, cfg, workspace)
    table = import_table(run, ELIGIBLE_HISTORY)
    table.replace_period(run.eligible_imports, cfg.period.start, cfg.period.end)
    pruned = table.read_partitioned().where(F.col("entry_quarter").isin(cfg.period.quarters()))
    report = imp.import_report(pruned.select(*schemas.names(schemas.IMPORTS_FINAL)), cfg)
    run.extract(report, f"import_report_{cfg.period.key}")
    return report


def quarterly_claim_run(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                        workspace: str | None = None) -> DataFrame:
    """The whole quarterly job, from the delivered files to the claim file.

    Stages both delivered files, writes the SKU map and the imports, refreshes the
    period in the eligible import history, writes the eligible exports and the
    claim lines, and extracts the import report and the claim file. In a workspace with
    earlier runs, the delivered imports join the import history, replacing the entry
    quarters they hold, and exports can match imports of any earlier delivery.
    """
    run = ClaimRun(spark, source_dir, cfg, workspace, stage_entries=True)
    table = import_table(run, ELIGIBLE_HISTORY)
    table.replace_period(run.eligible_imports, cfg.period.start, cfg.period.end)
    eligible_history = table.read()
    imports = import_table(run, IMPORT_HISTORY)
    imports.write_all(run.imports_final, [])
    claims = run.claim_lines(imports.read(), eligible_history)
    pruned = table.read_partitioned().where(F.col("entry_quarter").isin(cfg.period.quarters()))
    run.extract(imp.import_report(pruned.select(*schemas.names(schemas.IMPORTS_FINAL)), cfg),
                f"import_report_{cfg.period.key}")
    run.extract(claims, f"claims_{cfg.period.key}")
    return claims


def claim_file_extract(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                       workspace: str | None = None) -> DataFrame:
    """The period's claim lines as a header-delimited file folder, read back as written."""
    run = ClaimRun(spark, source_dir, cfg, workspace)
    path = run.extract(run.claim_lines(), f"claims_{cfg.period.key}")
    return run.read_extract(path, schemas.CLAIM_LINES)


def _entry_quarters(src: SourceTables) -> list[dt.date]:
    lo, hi = src.entry_lines.agg(F.min("entry_date"), F.max("entry_date")).first()
    return quarters_between(lo, hi) if lo is not None else []


def import_history_backfill(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                            workspace: str | None = None) -> DataFrame:
    """The eligible import history of every quarter from the first entry to the last.

    Blocking does not depend on the period, so all quarters come from one pass and
    are written with one partitioned write; each quarter is replaced whole, and a
    quarter left without rows is emptied.
    """
    return _backfilled(ClaimRun(spark, source_dir, cfg, workspace))


def _backfilled(run: ClaimRun) -> DataFrame:
    table = import_table(run, ELIGIBLE_HISTORY)
    rows = imp.eligible_imports_all(run.imports_final, run.src.sku_lines, run.cfg)
    table.write_all(rows, _entry_quarters(run.src))
    return table.read()


def _inputs(run: ClaimRun) -> str:
    """A name for the run's parameters and the present state of its source files."""
    files = None
    for name in schemas.SOURCES:
        found = run.src.table(name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        files = found if files is None else files.union(found)
    state = files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
    return hashlib.sha256(f"{run.cfg} {state}".encode()).hexdigest()[:16]


BACKFILL_START = dt.date(2020, 4, 1)
BACKFILL_END = dt.date(2024, 1, 1)


def claim_backfill_quarters(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                            workspace: str | None = None, start: dt.date = BACKFILL_START,
                            end: dt.date = BACKFILL_END, resume: bool = True) -> DataFrame:
    """Claim lines of every quarter in ``[start, end)``, each with its own period.

    Shared inputs are built once: the eligible import history of all quarters, the
    latest imports against it, and the eligible exports of the whole span (a unit's
    latest shipment falls in one quarter only). Each quarter's claims are then
    written to their own partition of one table, and a progress table records the
    finished quarters, so a restart in the same workspace continues with the unfinished
    ones. Other parameters or changed source files start anew, as does ``resume`` False.
    """
    span = Period(start, end)
    wide = cfg.with_period(span)
    wide = replace(wide, as_of=wide.pull_instant if cfg.as_of is None else cfg.as_of)
    run = ClaimRun(spark, source_dir, wide, workspace)
    folder = f"backfill/{_inputs(run)}"
    claims_path, progress = run.ws.path(f"{folder}/claims"), f"{folder}/claims_done"
    done: set[dt.date] = set()
    if resume and run.ws.exists(progress):
        done = {r[0] for r in run.ws.read(progress, schema=None).select("quarter").distinct().collect()}
    todo = [q for q in span.quarters() if q not in done]
    if todo:
        latest = run.ws.replace(clm.latest_imports(run.imports_final, _backfilled(run)), f"{folder}/latest_imports")
        s = run.src
        exports = run.ws.replace(exp.eligible_exports(run.enriched, s.inventory_items, s.po_items, s.factory_pos, wide),
                                 f"{folder}/eligible_exports")
        for q in todo:
            qcfg = replace(wide, period=Period(q, Period.quarter(q.year, (q.month - 1) // 3 + 1).end))
            lines = clm.claim_lines(exports, latest, qcfg)
            lines.write.mode("overwrite").parquet(f"{claims_path}/quarter={q.isoformat()}")
            run.ws.append(spark.createDataFrame([(q,)], "quarter DATE"), progress)
            log.info("claims of quarter %s written", q)
    schema = with_partition(schemas.CLAIM_LINES, "quarter")
    out = spark.read.schema(schema).parquet(claims_path)
    return out.where(F.col("quarter").isin(span.quarters())).select(
        "quarter", *schemas.names(schemas.CLAIM_LINES))


def import_history_upsert(spark: SparkSession, source_dir: str, workspace: str | None = None,
                          batch_year: int = 2023) -> DataFrame:
    """Merge a corrected entry report into the stored entry lines by entry number.

    Here the stored table is the entry lines imported outside ``batch_year`` and the
    corrected report those imported in it. Every entry of the batch replaces all
    stored lines of that entry, so lines dropped from a corrected entry disappear.
    """
    src = SourceTables(spark, source_dir)
    ws = Workspace.for_source(spark, source_dir, workspace)
    lines = src.entry_lines
    in_batch = F.year("import_date") == batch_year
    store = BucketedTable(spark, ws.path("entry_store"), schemas.ENTRY_LINES, "entry_no")
    store.overwrite(lines.where(~F.coalesce(in_batch, F.lit(False))))
    store.upsert(lines.where(in_batch), batch_id=f"entries_{batch_year}")
    return store.read()


def claim_run_diff(spark: SparkSession, source_dir: str, cfg: ClaimConfig = DEFAULT,
                   workspace: str | None = None) -> DataFrame:
    """Claim lines that differ between two runs of one period, as bags.

    Run A is the period's run as given; run B limits the import history to imports
    made before the period starts. ``exceptAll`` keeps multiplicities, so a line
    claimed twice in A and once in B appears once on side ``A``.
    """
    run = ClaimRun(spark, source_dir, cfg, workspace)
    before = run.imports_final.where(F.col("import_date") < F.lit(cfg.period.start))
    cols = schemas.names(schemas.CLAIM_LINES)[1:]
    a = run.claim_lines(write=False).select(*cols)
    b = run.claim_lines(import_history=before, write=False).select(*cols)
    return (a.exceptAll(b).select(F.lit("A").alias("side"), *cols)
            .unionByName(b.exceptAll(a).select(F.lit("B").alias("side"), *cols)))
