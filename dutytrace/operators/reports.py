"""Reports a filer reads next to the claim: summaries, reconciliations and flags.

Each function takes stage outputs (claim lines, eligible exports, serial facts,
imports) and returns a small table. Grouped counts and sums are ordinary
aggregates; the one global ranking uses ``functions.ranking.dense_rank`` so that no
single task sees every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ClaimConfig, DEFAULT
from ..functions import keys as K
from ..functions.ranking import dense_rank
from .common import in_period
from .exports import latest_shipments


# ---------------------------------------------------------------- claim lines

def claim_summary_by_destination(claims: DataFrame) -> DataFrame:
    return claims.groupBy("exporter", "destination").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("serialnumber").alias("serials"),
        F.countDistinct("entry_no").alias("entries"),
        F.sum("exportprice").alias("export_value"))


def claim_summary_by_hs_code(claims: DataFrame) -> DataFrame:
    return claims.groupBy("hs_code", "hs_code2").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("exportprice").alias("export_value"),
        F.min("exportdate").alias("first_export"),
        F.max("exportdate").alias("last_export"))


def duplicate_claim_serials(claims: DataFrame) -> DataFrame:
    """Serials on two or more claim lines: double provenance or a double match."""
    return (claims.groupBy("serialnumber")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("entry_no").alias("entries"))
            .where(F.col("lines") >= 2))


def claims_before_import(claims: DataFrame) -> DataFrame:
    """Claim lines exported before the import they claim against was made."""
    return claims.where(F.col("exportdate") < F.col("import_date")).select(
        "serialnumber", "entry_no", "exportdate", "import_date",
        F.datediff("import_date", "exportdate").cast("int").alias("days_early"))


def blocked_entry_claims(claims: DataFrame, blocked: DataFrame) -> DataFrame:
    """Claim lines against an entry with a blocked vendor, let through by the code test."""
    keys = blocked.where(F.col("entry_number").isNotNull()).select(F.col("entry_number").alias("entry_no"))
    return claims.join(keys, "entry_no", "left_semi").select("serialnumber", "entry_no", "hs_code", "exportdate")


def over_claimed_import_lines(claims: DataFrame, entry_units: DataFrame) -> DataFrame:
    """(entry, base code) pairs claimed for more units than were imported."""
    claimed = claims.groupBy("entry_no", "hs_code").agg(F.count(F.lit(1)).alias("claimed"))
    imported = entry_units.groupBy("entry_no", "hs_code").agg(F.sum("units").alias("imported"))
    j = claimed.join(imported, ["entry_no", "hs_code"], "left")
    return j.where(F.col("imported").isNull() | (F.col("claimed") > F.col("imported"))).select(
        "entry_no", "hs_code", "claimed", "imported")


def unmatched_eligible_exports(exports: DataFrame, latest: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """The period's eligible exports that found no import, with the first reason."""
    e = exports.where((F.col("isportfolio") == 1) & in_period("exportdate", cfg.period)
                      & F.col("customercountrycode").isin(list(cfg.destinations)))
    i = latest.select(F.col("po_numbers").alias("_po"), F.col("alliancestylecode").alias("_style"))
    missing = e.join(i, (e["masterfponum"] == i["_po"]) & (e["alliancestylecode"] == i["_style"]), "left_anti")
    reason = (F.when(F.col("masterfponum").isNull(), F.lit("no_provenance"))
              .when(F.col("alliancestylecode").isNull() | (F.col("alliancestylecode") == ""), F.lit("no_style"))
              .otherwise(F.lit("no_import")))
    return missing.select("serialnumber", "invoice", "exportdate", "customercountrycode", "productcode",
                          "masterfponum", "alliancestylecode", reason.alias("reason")).distinct()


# ---------------------------------------------------------------- shipments

def _foreign_shipped(enriched: DataFrame, cfg: ClaimConfig) -> DataFrame:
    return enriched.where((F.col("sstatus") == cfg.shipped_status) & (F.col("us") == 0))


def monthly_exports_by_site(enriched: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    return (_foreign_shipped(enriched, cfg)
            .groupBy(F.trunc("exportdate", "month").alias("month"), "sitename", "customercountrycode")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("serialnumber_join").alias("serials"),
                 F.sum("ssales").alias("sales")))


def approx_distinct_exported_serials(enriched: DataFrame, cfg: ClaimConfig = DEFAULT,
                                     log_size: int = 14) -> DataFrame:
    """Distinct exported units per destination and month, by HyperLogLog sketches.

    A sketch has 2**``log_size`` places at most; at 14 even small groups stay inside a
    5% error, and a sketch takes a few kilobytes.
    """
    return (_foreign_shipped(enriched, cfg)
            .groupBy("customercountrycode", F.trunc("exportdate", "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("serialnumber_join", log_size)).alias("serials_est")))


def serial_shipment_summary(facts: DataFrame) -> DataFrame:
    """Per unit: shipments, first and last dispatch, countries, latest status, foreign count."""
    return facts.select("serialnumber_join", "shipments", "first_dispatch", "last_dispatch", "countries",
                        F.col("latest.sstatus").alias("last_status"), "foreign_shipments")


def returns_before_export(facts: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Units whose latest shipment is a foreign shipped export but which were returned before.

    Returns are counted over rows other than the latest one; since the latest is a
    shipped row, that is every returned row.
    """
    latest_returned = F.when(F.col("latest.sstatus") == "returned", 1).otherwise(0)
    f = facts.where((F.col("latest.sstatus") == cfg.shipped_status) & (F.col("latest.us") == 0))
    return (f.select("serialnumber_join",
                     (F.col("returned_shipments") - latest_returned).alias("returns"),
                     F.col("latest.customercountrycode").alias("last_country"))
            .where(F.col("returns") > 0))


def export_value_by_product(facts: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Products ranked by value exported to the destinations in the period."""
    latest = latest_shipments(facts).where(
        (F.col("us") == 0) & (F.col("sstatus") == cfg.shipped_status)
        & F.col("customercountrycode").isin(list(cfg.destinations)) & in_period("exportdate", cfg.period))
    by_product = latest.groupBy("productcode").agg(
        F.countDistinct("serialnumber_join").alias("units"),
        F.sum(F.round("ssales", 2)).alias("value"))
    return dense_rank(by_product, "value", "rank").select("productcode", "units", "value", "rank")


def first_international_shipment(facts: DataFrame, provenance: DataFrame, with_destination: bool = False) -> DataFrame:
    """Each unit's first foreign shipment and the calendar days from receipt to it."""
    f = facts.where(F.col("firstintlshipmentdate").isNotNull()).alias("f")
    p = provenance.alias("p")
    j = f.join(p, F.col("f.serialnumber_join") == F.col("p.serialnumber"), "left")
    cols = [F.col("f.serialnumber_join"), F.col("p.receivedate"), F.col("f.firstintlshipmentdate"),
            F.datediff(F.to_date("f.firstintlshipmentdate"), F.to_date("p.receivedate")).cast("int")
            .alias("days_to_export"),
            F.col("f.firstshipmentcountry_us").alias("first_shipment_us")]
    if with_destination:
        cols.append(F.col("f.firstintlcountrycode").alias("destination"))
    return j.select(*cols)


def approx_receipt_to_export_quantiles(first_intl: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of days from receipt to first foreign shipment.

    ``accuracy`` bounds the rank error of each quantile by ``n / accuracy``.
    """
    return (first_intl.where(F.col("days_to_export").isNotNull())
            .groupBy("destination")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("days_to_export", 0.5, accuracy).cast("double").alias("p50"),
                 F.percentile_approx("days_to_export", 0.9, accuracy).cast("double").alias("p90")))


# ---------------------------------------------------------------- imports

def import_duty_by_quarter(entry_lines: DataFrame) -> DataFrame:
    """Value, duty and entries per entry quarter and origin over distinct report rows."""
    rows = entry_lines.distinct().where(F.col("entry_date").isNotNull())
    return rows.groupBy(F.trunc("entry_date", "quarter").alias("quarter"), "c_o").agg(
        F.countDistinct("entry_no").alias("entries"),
        F.count_if(~F.col("tariff_no").startswith("9903")).alias("base_lines"),
        F.sum("entered_value").alias("entered_value"),
        F.sum("duty").alias("duty"))


def top_import_styles(eligible: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` styles with the most imported units (a distributed top-k, no global sort)."""
    return (eligible.where(F.col("alliancestylecode").isNotNull())
            .groupBy("alliancestylecode").agg(F.sum("skuquantity").alias("units"))
            .orderBy(F.col("units").desc_nulls_last(), F.col("alliancestylecode").asc())
            .limit(k))


def import_unit_price_by_code(priced: DataFrame) -> DataFrame:
    return (priced.where(F.col("importunitprice").isNotNull())
            .groupBy(F.col("tariff_no").alias("hs_code"), F.trunc("import_date", "quarter").alias("quarter"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg("importunitprice").alias("avg_price"),
                 F.min("importunitprice").alias("min_price"),
                 F.max("importunitprice").alias("max_price")))


def approx_import_unit_price_quantiles(priced: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile unit price per tariff heading (first four digits)."""
    return (priced.where(F.col("importunitprice").isNotNull())
            .groupBy(F.left(F.col("tariff_no"), F.lit(4)).alias("heading"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("importunitprice", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("importunitprice", 0.95, accuracy).alias("p95")))


def hs_code_catalog(pairs: DataFrame) -> DataFrame:
    """SKU lines and entries behind each (base, second) tariff pair."""
    return pairs.groupBy("hs_code_clean", "hs_code2").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("entry_number").alias("entries"))


def sku_lines_without_product(sku_map_df: DataFrame) -> DataFrame:
    """Per entry, SKU map rows whose PO and style found no product code."""
    unmatched = F.col("productcode").isNull()
    return (sku_map_df.groupBy("entry_number")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(unmatched).alias("unmatched"),
                 F.sum(F.when(unmatched, F.col("quantity"))).alias("unmatched_quantity"))
            .where(F.col("unmatched") > 0))


def import_lines_without_skus(imports: DataFrame) -> DataFrame:
    """Priced import lines that matched no SKU detail."""
    none = (F.col("flex_id").isNull() & F.col("po_numbers").isNull() & F.col("productcode").isNull()
            & F.col("alliancestylecode").isNull())
    return imports.where(none).select("entry_no", "line", "hs_code", "hs_code2", "entry_date", "entered_value")


# ---------------------------------------------------------------- purchase orders

def serial_region_mismatch(matches: DataFrame, factory_pos: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Units left without a factory PO because every received one is of the other region.

    ``matches`` is ``match_factory_region(..., with_region=True)``. A PO item has at
    most two regions, so the per-item region list stays tiny.
    """
    regions = (factory_pos.where(F.col("fpostatus") == cfg.received_status)
               .groupBy(F.col("poitem_id").alias("po_item_id"))
               .agg(F.array_sort(F.collect_set(K.factory_region())).alias("factory_regions")))
    lost = matches.where(F.col("fponum").isNull() & F.col("po_item_id").isNotNull()).select(
        "serialnumber", "po_item_id", "unit_region").distinct()
    return lost.join(regions, "po_item_id").select("serialnumber", "po_item_id", "unit_region", "factory_regions")
