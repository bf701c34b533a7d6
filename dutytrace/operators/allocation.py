"""First-in-first-out drawdown of import quantities by exported units.

The direct-identification claim matches every export to the newest import of its
master PO and style without using quantities up. This operator allocates instead:
within each (master PO, style), exported units take the earliest import lot that
still holds unclaimed units and was imported before the export date.

The greedy allocation has a closed form, so it runs as running aggregates over a
sort instead of a loop. Number the key's exports j = 1..n in export order and let
A(t) be the units of lots imported strictly before t. Then the units used after
export j are M_j = min(M_{j-1} + 1, A(t_j)) = j + min(0, min_{i<=j} (A(t_i) - i)),
export j is served when M_j > M_{j-1}, and it takes unit number M_{j-1} (from 0)
in lot order: the lot whose unit range [start, end) holds that number.

Units left without a lot can still be claimed by substitution: they take, in the same
way, pieces that the drawdown left over and that share their tariff subheading.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions.ranking import row_number_within
from ..functions.scans import Running, running_within

KEY = ["masterfponum", "alliancestylecode"]
SUBHEADING_DIGITS = 8


def import_lots(sku_map_df: DataFrame, eligible_history: DataFrame) -> DataFrame:
    """One lot per SKU line that meets a tariff line of an eligible entry: units of a PO and style.

    Equal SKU lines are separate lots. A line that meets several tariff lines is one
    lot, with date and code of the earliest. Lines without units, PO or style hold nothing.
    """
    tariffs = eligible_history.where(F.col("import_date").isNotNull()).groupBy("entry_no", "hs_code", "hs_code2").agg(
        F.min("import_date").alias("import_date")).alias("t")
    lines = sku_map_df.where((F.col("quantity") > 0) & F.col("po_numbers").isNotNull()
                             & F.col("alliancestylecode").isNotNull()).alias("s")
    meets = ((F.col("s.entry_number") == F.col("t.entry_no")) & (F.col("s.hs_code_clean") == F.col("t.hs_code"))
             & (F.col("t.hs_code2").isNull() | (F.col("t.hs_code2") == F.col("s.hs_code2"))))
    return (lines.join(tariffs, meets)
            .groupBy("s.id", F.col("s.po_numbers").alias("masterfponum"),
                     K.strip_all("s.alliancestylecode", " ").alias("alliancestylecode"),
                     "t.entry_no", "s.flex_id", F.col("s.quantity").alias("units"))
            .agg(F.min(F.struct("t.import_date", "t.hs_code")).alias("tariff"))
            .select(*KEY, "entry_no", "flex_id", "tariff.import_date", "tariff.hs_code", "units"))


def export_units(exports: DataFrame) -> DataFrame:
    """One row per exported unit with a PO and style to draw from."""
    return (exports.where(F.col("masterfponum").isNotNull() & F.col("alliancestylecode").isNotNull())
            .select(*KEY, "serialnumber", "invoice", "exportdate").distinct())


def fifo_import_drawdown(lots: DataFrame, units: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Every exported unit with the lot of the same ``key`` it draws from (NULL when none is left).

    Columns: ``key``, serial, invoice, export date, ``served``, all columns that describe
    the lot, and the unit number taken. Lots of one import date go by entry, then by their
    other columns. Every running value is a ``running_within`` scan, so a key with a large
    share of all exports is spread over many tasks.
    """
    key = list(key)
    described = [c for c in lots.columns if c not in (*key, "units")]
    further = [c for c in described if c not in ("import_date", "entry_no")]

    def asc(*cols):
        return [F.col(c).asc_nulls_first() for c in cols]

    lots_pos = running_within(lots, key, asc("import_date", "entry_no", *further, "units"),
                              [Running("lot_end", "sum", F.col("units"))]
                              ).withColumn("lot_start", F.col("lot_end") - F.col("units"))

    # Units available strictly before each export: exports sort ahead of lots of the same day.
    events = (units.select(*key, F.col("exportdate").alias("day"), F.lit(0).alias("kind"),
                           F.lit(0.0).alias("units"), "serialnumber", "invoice")
              .unionByName(lots.select(*key, F.col("import_date").alias("day"), F.lit(1).alias("kind"),
                                       "units", F.lit(None).cast("string").alias("serialnumber"),
                                       F.lit(None).cast("string").alias("invoice"))))
    avail = (running_within(events, key, asc("day", "kind", "serialnumber", "invoice", "units"),
                            [Running("available", "sum", F.col("units"))])
             .where(F.col("kind") == 0)
             .select(*key, F.col("day").alias("exportdate"), "serialnumber", "invoice", "available"))

    in_order = asc("exportdate", "serialnumber", "invoice")
    numbered = row_number_within(avail, key, in_order, "j")
    gap = F.col("available") - F.col("j")
    used = (running_within(numbered, key, in_order,
                           [Running("slack", "min", gap), Running("slack_before", "min", gap, exclusive=True)])
            .withColumn("used", F.col("j") + F.least(F.lit(0.0), F.col("slack")))
            .withColumn("used_before", F.col("j") - 1 + F.least(F.lit(0.0), F.col("slack_before")))
            .withColumn("served", F.col("used") > F.col("used_before")))

    # The lot holding unit number `used_before`: the last lot starting at or before it.
    served = used.where("served").select(*key, "serialnumber", "invoice",
                                         F.col("used_before").alias("pos"), F.lit(1).alias("kind"))
    lot_marks = lots_pos.select(*key, F.col("lot_start").alias("pos"), F.lit(0).alias("kind"),
                                F.struct(*described).alias("lot"))
    marks = (served.withColumn("lot", F.lit(None).cast(lot_marks.schema["lot"].dataType))
             .unionByName(lot_marks.withColumn("serialnumber", F.lit(None).cast("string"))
                          .withColumn("invoice", F.lit(None).cast("string"))))
    placed = (running_within(marks, key, asc("pos", "kind", "serialnumber", "invoice"),
                             [Running("lot_found", "last", F.col("lot"))])
              .where(F.col("kind") == 1)
              .select(*key, "serialnumber", "invoice", "pos", F.col("lot_found").alias("lot")))

    ids = key + ["serialnumber", "invoice"]
    cond = reduce(lambda a, b: a & b, [F.col(f"u.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ids])
    out = used.alias("u").join(placed.alias("p"), cond, "left")
    return out.select(*[F.col(f"u.{c}") for c in ids], "u.exportdate", "u.served",
                      *[F.col(f"p.lot.{c}").alias(c) for c in described],
                      F.col("p.pos").cast("long").alias("unit_number"))


def unused_lots(lots: DataFrame, drawn: DataFrame) -> DataFrame:
    """The whole pieces that a drawdown leaves of ``lots``, by tariff subheading ``hs8``, entry, import date and code."""
    lot = [c for c in lots.columns if c != "units"]
    taken = drawn.where("served").select(*lot, F.lit(-1.0).alias("units"))
    left = lots.select(*lot, "units").union(taken).groupBy(*lot).agg(F.floor(F.sum("units")).cast("double").alias("units"))
    return (left.where((F.col("units") > 0) & (F.length("hs_code") >= SUBHEADING_DIGITS))
            .groupBy(F.left("hs_code", F.lit(SUBHEADING_DIGITS)).alias("hs8"), "entry_no", "import_date", "hs_code").agg(F.sum("units").alias("units")))


def product_subheadings(sku_map_df: DataFrame) -> DataFrame:
    """Each ``product`` with the subheading ``hs8`` it was last imported under; shorter codes are passed over."""
    coded = sku_map_df.where(F.col("productcode").isNotNull() & (F.length("hs_code_clean") >= SUBHEADING_DIGITS))
    latest = F.max(F.coalesce("cleared_customs_date", F.lit("0001-01-01").cast("date")))
    by_code = coded.groupBy(K.norm("productcode").alias("product"), "hs_code_clean").agg(latest.alias("cleared"))
    newest = F.struct((-F.unix_date("cleared")).alias("age"), "hs_code_clean")
    return by_code.groupBy("product").agg(F.min(newest)["hs_code_clean"].alias("code")).select(
        "product", F.left("code", F.lit(SUBHEADING_DIGITS)).alias("hs8"))


def substitution_claims(exports: DataFrame, lots: DataFrame, drawn: DataFrame, sku_map_df: DataFrame) -> DataFrame:
    """Exported units that ``drawn`` leaves without a lot, each with an unused import of its tariff subheading.

    ``drawn`` is the drawdown of ``lots``. Units go by export date and serial, imports by
    date, entry and code. A unit without subheading, or for which no piece imported before its
    export is left, keeps NULL import columns. No piece is used twice.
    """
    served = drawn.where("served").select("serialnumber").distinct()
    units = (exports.groupBy("serialnumber").agg(F.min(F.struct("exportdate", "productcode")).alias("unit"))
             .join(served, "serialnumber", "left_anti").select("serialnumber", "unit.*"))
    codes = product_subheadings(sku_map_df)
    units = units.join(codes, K.norm("productcode") == F.col("product"), "left").drop("product")
    wanting = units.where("hs8 is not null").select("hs8", "serialnumber", F.lit("").alias("invoice"), "exportdate")
    found = fifo_import_drawdown(unused_lots(lots, drawn), wanting, ["hs8"]).where("served")
    return units.join(found.select("serialnumber", "entry_no", "import_date", "hs_code"), "serialnumber", "left").select(
        "serialnumber", "exportdate", "productcode", "hs8", "entry_no", "import_date", "hs_code")
