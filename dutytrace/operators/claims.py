"""Matching eligible exports to imports and laying out the claim lines.

The match is direct identification by master PO and style: each export meets the
newest import line of its PO and style among imports whose tariff code appears in
the eligible history. This is not an as-of match: the newest import wins even when
it is dated after the export, and import quantities are not drawn down (see
``allocation.fifo_import_drawdown`` for a quantity-aware allocation). The tariff
code test can also let a blocked entry through (``blocked_entry_claims``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..config import ClaimConfig, DEFAULT
from ..functions import keys as K
from ..functions.ordering import first_row, full_order
from .common import in_period

LATEST_IMPORT_COLUMNS = ["entry_no", "po_numbers", "alliancestylecode", "import_date", "hs_code",
                         "hs_code2", "adv_rate", "adv_rate2", "unit_1", "description"]
_TYPES = {f.name: f.dataType for f in schemas.IMPORTS_FINAL.fields}
# Newest import first; then entry, codes and the remaining columns ascending.
LATEST_IMPORT_ORDER = full_order(
    [("import_date", True), ("entry_no", False), ("hs_code", False), ("hs_code2", False)],
    LATEST_IMPORT_COLUMNS)


def latest_imports(import_history: DataFrame, eligible_history: DataFrame) -> DataFrame:
    """Per (style without spaces, master PO), the newest import with an eligible code.

    NULL keys form their own groups. The pick is an aggregate, so the large group of
    lines without SKU detail (NULL PO and style) is combined map-side instead of
    being ranked in one task. The eligible codes are few and deduplicated before the
    semi join, so Spark can broadcast them.
    """
    codes = eligible_history.select("hs_code").distinct()
    rows = (import_history.join(codes, "hs_code", "left_semi")
            .withColumn("alliancestylecode", K.strip_all("alliancestylecode", " ")))
    picked = rows.groupBy("alliancestylecode", "po_numbers").agg(
        first_row(LATEST_IMPORT_ORDER, LATEST_IMPORT_COLUMNS, _TYPES).alias("_pick"))
    return picked.select("_pick.row.*")


def delivery_picks(imports: DataFrame) -> DataFrame:
    """Per delivery, master PO, style and tariff code: the import line that would be the latest.

    ``delivered`` is the first day of the delivery's quarter. Picks of several deliveries
    combine to that of all of them, so the history itself needn't be read again.
    """
    rows = imports.where("hs_code is not null").withColumn("alliancestylecode", K.strip_all("alliancestylecode", " "))
    picked = rows.groupBy(F.trunc("entry_date", "quarter").alias("delivered"), "po_numbers", "alliancestylecode", "hs_code").agg(
        first_row(LATEST_IMPORT_ORDER, LATEST_IMPORT_COLUMNS, _TYPES).alias("_pick"))
    return picked.select("delivered", "_pick.row.*")


def current_imports(picks: DataFrame, eligible_history: DataFrame) -> DataFrame:
    """The latest import of every master PO and style over time, one row per change.

    A line counts from the quarter ``since`` on, when it has been delivered and its tariff
    code has been seen on an eligible import, and is current until ``until`` (NULL: still).
    ``previous`` is the line it replaces. A PO and style has at most one row per quarter.
    """
    codes = eligible_history.groupBy("hs_code").agg(F.min(F.trunc("entry_date", "quarter")).alias("_seen"))
    known = picks.join(codes, "hs_code").withColumn("since", F.greatest("delivered", "_seen"))
    best = known.groupBy("po_numbers", "alliancestylecode", "since").agg(
        first_row(LATEST_IMPORT_ORDER, LATEST_IMPORT_COLUMNS, _TYPES).alias("_pick"))
    w = Window.partitionBy("po_numbers", "alliancestylecode").orderBy("since")
    best = best.select("po_numbers", "alliancestylecode", "since", F.min("_pick").over(w)["row"].alias("row"))
    before = F.lag("row").over(w)
    changed = best.withColumn("previous", before).where(F.col("previous").isNull() | ~F.col("row").eqNullSafe(F.col("previous")))
    return changed.select("since", F.lead("since").over(w).alias("until"), "previous", "row.*")


def import_changes(current: DataFrame) -> DataFrame:
    """The log of ``current_imports``: each quarter's new or replaced imports by master PO and style."""
    same = [F.col(c).eqNullSafe(F.col(f"previous.{c}")) for c in ("entry_no", "import_date", "hs_code", "hs_code2")]
    return current.where(F.col("previous").isNull() | ~(same[0] & same[1] & same[2] & same[3])).select(
        F.col("since").alias("quarter"), "po_numbers", "alliancestylecode", "entry_no", "import_date", "hs_code", "hs_code2",
        F.col("previous.entry_no").alias("previous_entry_no"))


def pull_date(cfg: ClaimConfig, quarter: Column | None = None):
    """Calendar date of ``as_of`` in the report time zone; unset, it is the end of the period or of ``quarter``."""
    instant = F.lit(cfg.pull_instant) if quarter is None or cfg.as_of else F.add_months(quarter, 3)
    instant = instant.cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(cfg.report_timezone), instant))


def claim_lines(exports: DataFrame, latest: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Eligible exports joined to their latest import, in the 23-column claim layout.

    Unmatched exports are dropped. A unit with two provenance rows keeps two lines.
    The export's master PO is compared as stored, and NULL never matches.
    """
    e = exports.where((F.col("isportfolio") == 1)
                      & in_period("exportdate", cfg.period)
                      & F.col("customercountrycode").isin(list(cfg.destinations))).alias("e")
    i = latest.alias("i")
    return e.join(i, _same_goods(), "inner").select(*_layout(cfg, pull_date(cfg)))


def claims_by_quarter(exports: DataFrame, current: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Claim lines of every quarter, each against the imports current at its end (``current_imports``)."""
    quarter = F.col("e.quarter")
    at_end = (F.col("i.since") <= quarter) & (F.col("i.until").isNull() | (F.col("i.until") > quarter))
    return exports.alias("e").join(current.alias("i"), _same_goods() & at_end, "inner").select(
        quarter.alias("quarter"), *_layout(cfg, pull_date(cfg, quarter)))


def _same_goods() -> Column:
    return ((F.col("e.masterfponum") == F.col("i.po_numbers"))
            & (F.col("e.alliancestylecode") == F.col("i.alliancestylecode")))


def _layout(cfg: ClaimConfig, pulled: Column) -> list[Column | str]:
    return [
        pulled.alias("pull_date"),
        F.col("e.sitename").alias("exporter"), "e.exportdate",
        F.lit(cfg.carrier).alias("carrier"), "e.trackingnumber",
        F.col("e.customercountrycode").alias("destination"), "e.productcode", "e.invoice",
        "e.serialnumber", F.lit("").alias("tracking2"), F.lit(1).cast("int").alias("qty"),
        F.lit(cfg.claim_unit).alias("unitofmeasure"), "i.hs_code", "i.hs_code2",
        F.col("e.productname").alias("description"), "e.exportprice", "i.unit_1", "i.entry_no",
        F.lit(0).cast("int").alias("substituted"), "e.alliancestylecode", "i.import_date",
        F.col("i.description").alias("importdescription"), "e.deliverydate",
    ]
