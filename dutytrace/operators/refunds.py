"""What claims are worth, which of them must be withdrawn, and the records that prove them.

``claims`` are claim lines with their ``quarter`` (``claims.claims_by_quarter``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ClaimConfig, DEFAULT
from ..functions import keys as K

REFUND_RATE = 0.99
PIECE_UNITS = ("DOZ", "NO", "PRS", "PCS")


def unit_duties(entry_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Duty paid per piece, by entry and base tariff code: ``entry_no``, ``hs_code``, ``unit_duty``.

    A line's duty includes its surcharges. A code repeated on one line counts once, with
    its greatest duty and units. Lines that don't count pieces are left out with their duty.
    """
    units = F.when(F.col("unit_1").isin(*PIECE_UNITS), K.units())
    codes = entry_lines.where("tariff_no is not null").groupBy("entry_no", "line", F.col("tariff_no").alias("hs_code")).agg(
        F.max(F.coalesce("duty", F.lit(0.0))).alias("duty"), F.max(units).alias("units"))
    surcharge = F.col("hs_code").isin(list(cfg.surcharge_codes))
    added = codes.where(surcharge).groupBy("entry_no", "line").agg(F.sum("duty").alias("added"))
    lines = codes.where(~surcharge & (F.col("units") > 0)).join(added, ["entry_no", "line"], "left")
    return lines.groupBy("entry_no", "hs_code").agg(
        (F.sum(F.col("duty") + F.coalesce("added", F.lit(0.0))) / F.sum("units")).alias("unit_duty"))


def claim_refunds(claims: DataFrame, entry_lines: DataFrame, cfg: ClaimConfig = DEFAULT, rate: float = REFUND_RATE) -> DataFrame:
    """Every claim line with the duty of one piece and the refund; NULL where no line counts pieces."""
    duties = unit_duties(entry_lines, cfg)
    return claims.join(duties, ["entry_no", "hs_code"], "left").select(
        "quarter", "serialnumber", "entry_no", "hs_code", "hs_code2", "unit_duty", (F.col("unit_duty") * F.col("qty") * rate).alias("refund"))


def refund_corrections(claims: DataFrame, filed: DataFrame, corrected: DataFrame, entries: DataFrame,
                       cfg: ClaimConfig = DEFAULT, rate: float = REFUND_RATE) -> DataFrame:
    """Claims on ``entries`` with the refund by the ``filed`` entry lines and by the ``corrected`` ones.

    Claims stay as filed, repeats included. A refund is NULL where no line counts pieces.
    """
    of = lambda df: df.join(entries.select("entry_no").distinct(), "entry_no", "left_semi")
    found = of(claims)
    for name, lines in (("filed_refund", filed), ("corrected_refund", corrected)):
        duties = unit_duties(of(lines), cfg)
        found = found.join(duties, ["entry_no", "hs_code"], "left").withColumn(name, F.col("unit_duty") * F.col("qty") * rate).drop("unit_duty")
    return found.select("quarter", "serialnumber", "entry_no", "hs_code", "filed_refund", "corrected_refund")


def claims_to_withdraw(refunds: DataFrame, states: DataFrame) -> DataFrame:
    """Claimed units that shipped again after the quarter they were claimed in, with the refund at stake.

    ``refunds`` comes from ``claim_refunds`` and ``states`` from ``exports.serial_quarters``,
    so the next dispatch is found among one row per unit and quarter.
    """
    units = refunds.groupBy("quarter", "serialnumber").agg(
        F.array_sort(F.collect_set("entry_no")).alias("entries"), F.sum("refund").alias("refund"))
    units = units.withColumn("claimed_again", F.lead("quarter").over(Window.partitionBy("serialnumber").orderBy("quarter")))
    later = states.select(F.concat(F.lit("s"), "serialnumber_join").alias("serialnumber"), "dispatched", "first_dispatch")
    return (units.join(later, "serialnumber").where("dispatched > quarter")
            .groupBy("quarter", "serialnumber", "entries", "refund", "claimed_again").agg(F.min("first_dispatch").alias("next_dispatch"))
            .select("quarter", "serialnumber", "entries", "refund", "next_dispatch", "claimed_again"))


def claimed_inventory(claims: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """The received units that ``claims`` name."""
    units = claims.select(F.col("serialnumber").alias("unit"))
    return inventory_items.join(units, F.concat(F.lit("s"), inventory_items["serialnumber"].cast("string")) == F.col("unit"), "left_semi")


def claim_evidence(claims: DataFrame, inventory_items: DataFrame, provenance: DataFrame, sku_lines: DataFrame,
                   enriched: DataFrame) -> DataFrame:
    """The purchase, import, receipt and shipping records behind each claimed unit and entry.

    Every list is gathered for claimed units alone, from distinct values, so repeated input
    rows change nothing.
    """
    key = ["quarter", "serialnumber", "entry_no"]
    proved = claims.groupBy(*key).agg(F.min("exportdate").alias("exportdate"), F.min("import_date").alias("import_date"),
                                      F.collect_set("alliancestylecode").alias("styles"))
    units = proved.select("quarter", "serialnumber").distinct()
    named = lambda df: df.withColumn("serialnumber", F.concat(F.lit("s"), F.col("serialnumber").cast("string")))
    gathered = lambda c: F.array_sort(F.collect_set(c)).alias(f"{c}s")

    received = named(inventory_items).groupBy("serialnumber").agg(F.min(F.struct("receivedate", "ponum")).alias("receipt"))
    factory = named(provenance).join(units.select("serialnumber").distinct(), "serialnumber", "left_semi").groupBy("serialnumber").agg(gathered("fponum"))
    dispatches = (units.join(enriched.select("serialnumber", "rdate"), "serialnumber").where(F.col("rdate") < F.add_months("quarter", 3))
                  .groupBy("quarter", "serialnumber").agg(gathered("rdate")))
    shipped = sku_lines.select(F.col("entry_number").alias("entry_no"), K.sku_style("sku").alias("style"), "flex_id").distinct()
    flexes = proved.select(*key, F.explode("styles").alias("style")).join(shipped, ["entry_no", "style"]).groupBy(*key).agg(gathered("flex_id"))
    found = (proved.join(received, "serialnumber", "left").join(factory, "serialnumber", "left")
             .join(dispatches, ["quarter", "serialnumber"], "left").join(flexes, key, "left"))
    day = F.to_date("receipt.receivedate")
    listed = lambda c, kind: F.coalesce(F.col(c), F.array().cast(f"array<{kind}>"))
    return found.select(
        *key, "exportdate", "import_date", "receipt.receivedate", "receipt.ponum",
        listed("fponums", "string").alias("fponums"), listed("flex_ids", "string").alias("flex_ids"),
        listed("rdates", "timestamp_ntz").alias("dispatches"),
        F.coalesce((F.col("import_date") <= day) & (day < F.col("exportdate")), F.lit(False)).alias("in_order"))
