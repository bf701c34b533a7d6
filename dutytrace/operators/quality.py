"""Checks on the delivered data: quarantines, gaps, duplicates and reconciliations.

A quarantine keeps every input row and tags it with the first rule it breaks
(``reason`` NULL for clean rows). Lookups against other tables use deduplicated
keys in left joins, so a check never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ClaimConfig, DEFAULT
from ..functions import keys as K


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose test is true, else NULL."""
    out = None
    for name, failed in rules:
        test = F.coalesce(failed, F.lit(False))
        out = F.when(test, F.lit(name)) if out is None else out.when(test, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def _flag(keys: DataFrame, flag: str) -> DataFrame:
    return keys.distinct().withColumn(flag, F.lit(True))


def shipment_line_quarantine(shipment_lines: DataFrame, shipments: DataFrame, sales_orders: DataFrame,
                             countries: DataFrame, products: DataFrame) -> DataFrame:
    """Every shipment line with the first rule it breaks, in rule order."""
    cols = shipment_lines.columns
    ship = shipments.select(F.col("shipmentid").alias("_sid"), F.col("transactionid").alias("_tid"))
    orders = _flag(sales_orders.select(F.col("transactionid").alias("_otid")), "_has_order")
    ctry = _flag(countries.select(F.col("country").alias("_country")), "_has_country")
    prod = _flag(products.select(K.norm("code").alias("_pcode")), "_has_product")
    j = (shipment_lines
         .join(ship, shipment_lines["shipmentid"] == ship["_sid"], "left")
         .join(orders, F.col("_tid") == F.col("_otid"), "left")
         .join(ctry, F.col("shippingcountry") == F.col("_country"), "left")
         .join(prod, F.col("productcode") == F.col("_pcode"), "left"))
    serial = K.serial_key("serialnumber")
    reason = first_failure([
        ("blank_serial", serial.isNull() | (serial == "")),
        ("no_shipment", F.col("_sid").isNull()),
        ("no_order", F.col("_has_order").isNull()),
        ("unknown_country", F.col("_has_country").isNull()),
        ("unknown_product", F.col("_has_product").isNull()),
        ("null_status", F.col("sstatus").isNull()),
    ])
    return j.select(*cols, reason.alias("reason"))


def entry_line_quarantine(entry_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Every entry report row with the first rule it breaks, in rule order.

    Base and surcharge lines are told apart as in ``classify_tariff_lines`` but
    without the import date cut-off.
    """
    tariff = F.col("tariff_no")
    is_surcharge = tariff.isin(list(cfg.surcharge_codes))
    is_base = tariff.isNotNull() & ~tariff.isin(list(cfg.surcharge_codes) + list(cfg.ignored_codes))
    base_keys = _flag(entry_lines.where(is_base).select(F.col("entry_no").alias("_e"),
                                                        F.col("line").alias("_l")), "_has_base")
    j = entry_lines.join(base_keys, (F.col("entry_no") == F.col("_e")) & (F.col("line") == F.col("_l")), "left")
    units = K.units()
    reason = first_failure([
        ("null_entry", F.col("entry_no").isNull()),
        ("null_tariff", tariff.isNull()),
        ("bad_line", F.col("line").isNull() | ~F.col("line").rlike("^[0-9]+$")),
        ("null_entry_date", F.col("entry_date").isNull()),
        ("orphan_surcharge", is_surcharge & F.col("_has_base").isNull()),
        ("zero_units", is_base & (units.isNull() | (units == 0))),
    ])
    return j.select("entry_no", "line", "tariff_no", "entry_date", "quantity_1", "unit_1", reason.alias("reason"))


def sku_line_quarantine(sku_lines: DataFrame, entry_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Every SKU line with the first rule that keeps it from reaching an import line."""
    entries = _flag(entry_lines.select(F.col("entry_no").alias("_entry")), "_known")
    j = sku_lines.join(entries, F.col("entry_number") == F.col("_entry"), "left")
    pairs = K.hs_pairs(K.pair_hs_codes(), cfg.max_hs_pairs)
    po = K.sku_po()
    reason = first_failure([
        ("null_entry", F.col("entry_number").isNull()),
        ("no_tariff", pairs.isNull() | (F.size(pairs) == 0)),
        ("no_po", po.isNull() | (po == "")),
        ("no_style", K.sku_style("sku") == ""),
        ("unknown_entry", F.col("_known").isNull()),
    ])
    return j.select("flex_id", "entry_number", "sku", "po_numbers", "hs_code", reason.alias("reason"))


def reason_counts(tagged: DataFrame) -> DataFrame:
    """Rows per quarantine reason (NULL = clean)."""
    return tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def shipment_line_dedup(shipment_lines: DataFrame) -> DataFrame:
    """One row per distinct shipment line with the number of copies.

    Grouping on every column is combined map-side, so even a line repeated a
    billion times collapses before the shuffle.
    """
    return shipment_lines.groupBy(*shipment_lines.columns).agg(F.count(F.lit(1)).alias("copies"))


def country_mapping_gaps(shipment_lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Shipping-country spellings with no exact country, or a country of unknown status."""
    c = countries.select(F.col("country").alias("_country"), F.col("us").alias("_us"), F.lit(True).alias("_hit"))
    j = shipment_lines.join(c, F.col("shippingcountry") == F.col("_country"), "left")
    gaps = j.where(F.col("_hit").isNull() | F.col("_us").isNull())
    return gaps.groupBy("shippingcountry").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("serialnumber").alias("serials"),
        F.max(F.col("_hit").isNull()).alias("unmapped"))


def product_code_gaps(shipment_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Shipment product codes matching no normalised product master code."""
    codes = products.select(K.norm("code").alias("_pcode")).distinct()
    return (shipment_lines.join(codes, F.col("productcode") == F.col("_pcode"), "left_anti")
            .groupBy("productcode").agg(F.count(F.lit(1)).alias("lines")))


def orphan_shipment_lines(shipment_lines: DataFrame, shipments: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Lines lost by the inner joins, per missing kind and dispatch year."""
    ship = shipments.select(F.col("shipmentid").alias("_sid"), F.col("transactionid").alias("_tid"))
    no_ship = (shipment_lines.join(ship, shipment_lines["shipmentid"] == ship["_sid"], "left_anti")
               .select(F.lit("shipment").alias("kind"), "rdate"))
    with_ship = shipment_lines.join(ship, shipment_lines["shipmentid"] == ship["_sid"], "inner")
    orders = sales_orders.select(F.col("transactionid").alias("_otid"))
    no_order = (with_ship.join(orders, F.col("_tid") == F.col("_otid"), "left_anti")
                .select(F.lit("order").alias("kind"), "rdate"))
    return (no_ship.unionByName(no_order)
            .groupBy("kind", F.year("rdate").alias("year")).agg(F.count(F.lit(1)).alias("lines")))


def inventory_without_po(inventory_items: DataFrame, po_items: DataFrame) -> DataFrame:
    """Received units whose PO and product match no PO item."""
    p = po_items.select(K.norm("ponum").alias("_po"), K.norm("productcode").alias("_prod")).distinct()
    return (inventory_items
            .join(p, (K.norm("ponum") == F.col("_po")) & (K.norm("product") == F.col("_prod")), "left_anti")
            .select("serialnumber", "ponum", "product", "receivedate"))


def serial_key_collisions(shipment_lines: DataFrame) -> DataFrame:
    """Serial keys that merge two or more raw spellings once lower-case ``s`` is removed."""
    key = K.serial_key("serialnumber")
    return (shipment_lines.where(key.isNotNull() & (key != ""))
            .groupBy(key.alias("serialnumber_join"))
            .agg(F.array_sort(F.collect_set("serialnumber")).alias("spellings"),
                 F.count(F.lit(1)).alias("lines"))
            .where(F.size("spellings") >= 2))


def staged_row_counts(sources: dict[str, DataFrame], staged: dict[str, DataFrame],
                      totals: dict[str, str]) -> DataFrame:
    """Source rows, staged rows and a staged total per source, with ``ok`` when counts agree."""
    parts = []
    for name, src in sources.items():
        source_rows = src.select(F.count(F.lit(1))).scalar()
        parts.append(staged[name].agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.sum(totals[name]).cast("double").alias("quantity_total"),
        ).select(F.lit(name).alias("source"), source_rows.alias("source_rows"), "staged_rows",
                 "quantity_total", (source_rows == F.col("staged_rows")).alias("ok")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
