"""Export side of the claim: shipment history, provenance and eligible exports.

A unit qualifies when its *latest* shipment is a shipped export to a listed
destination in the period, and it either first shipped abroad or first went abroad
within ``max_days_to_first_export`` days of its receipt. The latest-shipment and
first-shipment facts are computed with aggregates (``first_row``) instead of
windows, so Spark combines them map-side and a serial with a huge history never
lands whole in one task. ``serial_history``, whose output ranks every row, numbers
rows over a range-partitioned sort for the same reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..config import ClaimConfig, DEFAULT, Period
from ..functions import keys as K
from ..functions.ordering import first_row
from ..functions.ranking import row_number_within
from .common import in_period

ENRICHED = schemas.names(schemas.ENRICHED_SHIPMENTS)
ENRICHED_TYPES = {f.name: f.dataType for f in schemas.ENRICHED_SHIPMENTS.fields}
# Newest first; equal times by the higher shipment id. ``first_row`` breaks any
# remaining tie by the whole row, column by column ascending with NULLs first.
LATEST_ORDER = [("rdate", True), ("shipmentid", True)]
# Oldest first; equal times by the lower shipment id, then the whole row.
EARLIEST_ORDER = [("rdate", False), ("shipmentid", False)]
# Ties go by the row's columns in turn, so those after ``us`` can't change which ``us`` comes first.
UP_TO_US = ENRICHED[:ENRICHED.index("us") + 1]


def enrich_shipments(shipment_lines: DataFrame, shipments: DataFrame, sales_orders: DataFrame,
                     site_flags: DataFrame, countries: DataFrame, products: DataFrame,
                     cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Every serialised shipment line since ``min_dispatch_date`` with its context.

    Inner joins to the shipment and to the order of that shipment; left joins to the
    site, the country (exact name) and the product (normalised master code). Lines
    whose serial is blank once lower-case ``s`` is removed are dropped.

    Shipments are joined to their orders first, so the largest table, the lines, is
    shuffled once (by shipment id) rather than once per fact join.
    """
    lines = (shipment_lines
             .where(F.col("rdate") >= F.lit(cfg.min_dispatch_date))
             .withColumn("serialnumber_join", K.serial_key("serialnumber"))
             .where(F.col("serialnumber_join") != ""))
    ship = shipments.alias("sh").join(
        sales_orders.alias("o"), F.col("sh.transactionid") == F.col("o.transactionid"), "inner"
    ).select(F.col("sh.shipmentid").alias("ship_id"), "sh.trackingnumber", "sh.deliverydate",
             F.col("sh.cost").alias("ship_cost"), "o.shippingoption")
    sites = site_flags.select(F.col("ordertype").alias("site_ordertype"), "sitename")
    ctry = countries.select("country", "countrycode", F.col("us").alias("country_us"))
    prod = products.select(K.norm("code").alias("product_key"), "name", "isportfolio")
    j = (lines.join(ship, lines["shipmentid"] == ship["ship_id"], "inner")
         .join(sites, F.col("ordertype") == F.col("site_ordertype"), "left")
         .join(ctry, F.col("shippingcountry") == F.col("country"), "left")
         .join(prod, F.col("productcode") == F.col("product_key"), "left"))
    day = F.to_date("rdate")
    return j.select(
        "sitename", F.col("invoicenum").alias("invoice"), "transactionid", "shipmentid",
        "trackingnumber", "sstatus", F.col("shippingcountry").alias("customercountry"),
        F.col("countrycode").alias("customercountrycode"), F.col("country_us").alias("us"),
        day.alias("dispatchdate"), F.date_add(day, cfg.export_lag_days).alias("exportdate"),
        "deliverydate", "serialnumber_join",
        F.concat(F.lit("s"), F.col("serialnumber_join")).alias("serialnumber"),
        "productcode", "ssales", F.col("ship_cost").alias("cost"),
        F.col("name").alias("productname"), "isportfolio", "shippingoption", "rdate",
    )


def lines_of_exported_units(shipment_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """All shipment lines, of any date, of the serials with a line that counts as exported in the period.

    Only these units can have their latest shipment in the period, so no other unit's
    history has to be joined and aggregated for it.
    """
    lag = timedelta(days=cfg.export_lag_days)
    moved = (shipment_lines.where(in_period("rdate", Period(cfg.period.start - lag, cfg.period.end - lag)))
             .select(K.serial_key("serialnumber").alias("unit")).distinct())
    return shipment_lines.join(moved, K.serial_key(shipment_lines["serialnumber"]) == F.col("unit"), "left_semi")


def lines_of_claimable_units(shipment_lines: DataFrame, countries: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """All shipment lines, of any date and country, of the serials that were ever shipped to a claim country.

    Only these units can be claimed in any period, so no other unit's history has to be
    joined and aggregated for it. Lines without a serial belong to no unit.
    """
    abroad = countries.where((F.col("us") == 0) & F.col("countrycode").isin(list(cfg.destinations)))
    sent = (shipment_lines.where(F.col("sstatus") == cfg.shipped_status)
            .join(abroad, F.col("shippingcountry") == F.col("country"), "left_semi")
            .select(K.serial_key("serialnumber").alias("unit")).distinct())
    lines = shipment_lines.where(K.serial_key("serialnumber") != "")
    return lines.join(sent, K.serial_key(lines["serialnumber"]) == F.col("unit"), "left_semi")


def _foreign(us="us"):
    return F.col(us).isNull() | (F.col(us) != 1)


def serial_facts(enriched: DataFrame, summary: bool = False, first_foreign: bool = False) -> DataFrame:
    """One row per serial: its latest shipment and its first-shipment facts.

    Columns: ``serialnumber_join``, ``latest`` (struct of the latest row),
    ``firstshipmentcountry_us`` (``us`` of the earliest row, NULL kept) and
    ``firstintlshipmentdate`` (earliest time of a row whose ``us`` is not 1). With
    ``summary`` also counts, first and last dispatch, distinct country codes and the
    numbers of foreign and returned shipments. With ``first_foreign`` also
    ``firstintlcountrycode``, the country code of the earliest row whose ``us`` is not 1.
    """
    aggs = [
        first_row(LATEST_ORDER, ENRICHED, ENRICHED_TYPES).alias("_latest"),
        first_row(EARLIEST_ORDER, ENRICHED, ENRICHED_TYPES).alias("_first"),
        F.min(F.when(_foreign(), F.col("rdate"))).alias("firstintlshipmentdate"),
    ]
    if summary:
        aggs += [
            F.count(F.lit(1)).alias("shipments"),
            F.min("rdate").alias("first_dispatch"),
            F.max("rdate").alias("last_dispatch"),
            F.array_sort(F.collect_set("customercountrycode")).alias("countries"),
            F.count_if(F.col("us") == 0).alias("foreign_shipments"),
            F.count_if(F.col("sstatus") == "returned").alias("returned_shipments"),
        ]
    if first_foreign:
        aggs.append(first_row(EARLIEST_ORDER, ENRICHED, ENRICHED_TYPES, where=_foreign())
                    .alias("_first_foreign"))
    facts = enriched.groupBy("serialnumber_join").agg(*aggs)
    rest = [c for c in facts.columns if c not in ("serialnumber_join", "_latest", "_first", "_first_foreign")]
    extra = [F.col("_first_foreign.row.customercountrycode").alias("firstintlcountrycode")] if first_foreign else []
    return facts.select(
        "serialnumber_join",
        F.col("_latest.row").alias("latest"),
        F.col("_first.row.us").alias("firstshipmentcountry_us"),
        *rest, *extra,
    )


def serial_history(enriched: DataFrame) -> DataFrame:
    """Every enriched row with ``rn`` (1 = latest) and the serial's first-shipment facts.

    ``rn`` is a row number within the serial, newest first, computed over a
    range-partitioned sort (``functions.ranking.row_number_within``) rather than a
    window partitioned by serial, so a serial holding a large share of all lines is
    spread over many tasks. The first-shipment facts are map-side combined
    aggregates (``serial_facts``) of the sorted rows and ride along with the per-task
    pieces, so the joins behind ``enriched`` run once.
    """
    newest = [F.col("rdate").desc(), F.col("shipmentid").desc(),
              *[F.col(c).asc_nulls_first() for c in ENRICHED]]
    facts = lambda rows: serial_facts(rows).select("serialnumber_join", "firstshipmentcountry_us",
                                                   "firstintlshipmentdate")
    ranked = row_number_within(enriched.select(*ENRICHED), ["serialnumber_join"], newest, "rn",
                               key_facts=facts)
    return ranked.select(*ENRICHED, "rn", "firstshipmentcountry_us", "firstintlshipmentdate")


def latest_shipments(facts: DataFrame) -> DataFrame:
    """The ``rn = 1`` rows of ``serial_history``, one per serial, from ``serial_facts``."""
    return facts.select("latest.*", F.lit(1).alias("rn"),
                        "firstshipmentcountry_us", "firstintlshipmentdate")


def qualifying_latest(facts: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Serials whose latest shipment is a shipped export to a destination in the period."""
    return latest_shipments(facts).where(_qualifies(cfg) & in_period("exportdate", cfg.period))


def _qualifies(cfg: ClaimConfig):
    return ((F.col("us") == 0)
            & (F.col("sstatus") == cfg.shipped_status)
            & F.col("customercountrycode").isin(list(cfg.destinations))
            & (F.col("isportfolio") == 1))


def serial_quarters(enriched: DataFrame) -> DataFrame:
    """One row per serial and quarter of dispatch: where the unit stood when the quarter ended.

    Columns: ``serialnumber_join``, ``dispatched`` (first day of the quarter), ``latest``
    (struct of the quarter's latest row), ``first_dispatch`` (the quarter's earliest),
    ``next_quarter`` and ``next_dispatch`` (of the unit's next quarter with a shipment), and
    the first-shipment facts of ``serial_facts``. Rows are aggregated before the window, so
    a serial has at most one row per quarter in it, however often it was shipped.
    """
    states = enriched.groupBy("serialnumber_join", F.trunc("dispatchdate", "quarter").alias("dispatched")).agg(
        first_row(LATEST_ORDER, ENRICHED, ENRICHED_TYPES).alias("_latest"),
        first_row(EARLIEST_ORDER, UP_TO_US, ENRICHED_TYPES).alias("_first"),
        F.min("rdate").alias("first_dispatch"),
        F.min(F.when(_foreign(), F.col("rdate"))).alias("_foreign"))
    states = states.select("serialnumber_join", "dispatched", F.col("_latest.row").alias("latest"), "first_dispatch",
                           F.col("_first.row.us").alias("_first_us"), "_foreign")
    w = Window.partitionBy("serialnumber_join").orderBy("dispatched")
    every = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return states.select(
        "serialnumber_join", "dispatched", "latest", "first_dispatch",
        F.lead("dispatched").over(w).alias("next_quarter"), F.lead("first_dispatch").over(w).alias("next_dispatch"),
        F.first("_first_us").over(every).alias("firstshipmentcountry_us"),
        F.min("_foreign").over(every).alias("firstintlshipmentdate"))


def exports_by_quarter(states: DataFrame, inventory_items: DataFrame, po_items: DataFrame,
                       factory_pos: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """``eligible_exports`` of every quarter, each from the shipments known when it ended.

    ``states`` comes from ``serial_quarters``; ``quarter`` is added. A unit that was shipped
    again later keeps its earlier export. A unit dispatched on a quarter's last day is
    exported in the next quarter, unless it is dispatched again by then. The unit's first
    shipments are no later than the export, so they are known too.
    """
    quarter = F.trunc("latest.exportdate", "quarter")
    known = states.where((quarter == F.col("dispatched")) | F.col("next_quarter").isNull() | (F.col("next_quarter") > quarter))
    candidates = known.select("latest.*", F.lit(1).alias("rn"), "firstshipmentcountry_us", "firstintlshipmentdate",
                              quarter.alias("quarter")).where(_qualifies(cfg))
    return with_provenance(candidates, inventory_items, po_items, factory_pos, cfg, extra=["quarter"])


# ---------------------------------------------------------------- provenance

def _inventory_matches(inventory_items: DataFrame, po_items: DataFrame, factory_pos: DataFrame,
                       cfg: ClaimConfig) -> DataFrame:
    i = inventory_items.select("*", K.norm("ponum").alias("_po"), K.norm("product").alias("_prod"),
                               K.unit_region().alias("_region")).alias("i")
    p = po_items.select("*", K.norm("ponum").alias("_po"), K.norm("productcode").alias("_prod")).alias("p")
    f = (factory_pos.where(F.col("fpostatus") == cfg.received_status)
         .select("*", K.factory_region().alias("_region")).alias("f"))
    return (i.join(p, (F.col("i._po") == F.col("p._po")) & (F.col("i._prod") == F.col("p._prod")), "left")
            .join(f, (F.col("f.poitem_id") == F.col("p.id")) & (F.col("i._region") == F.col("f._region")),
                  "left"))


def match_factory_region(inventory_items: DataFrame, po_items: DataFrame, factory_pos: DataFrame,
                         cfg: ClaimConfig = DEFAULT, with_region: bool = False) -> DataFrame:
    """Each unit's PO item, paired with its received factory POs of the unit's region.

    A unit whose factory POs are all of the other region keeps one row with the
    factory columns NULL; two matching factory POs give two rows. ``with_region``
    adds the unit's region as ``unit_region``.
    """
    extra = [F.col("i._region").alias("unit_region")] if with_region else []
    return _inventory_matches(inventory_items, po_items, factory_pos, cfg).select(
        "i.serialnumber", "i.ponum", "i.product", F.col("p.id").alias("po_item_id"),
        "f.fponum", "f.masterfponum", *extra)


def inventory_provenance(inventory_items: DataFrame, po_items: DataFrame, factory_pos: DataFrame,
                         cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Serial (as text) → PO, factory PO, master PO, receipt time and style code.

    Only single units received from ``min_receive_date`` on. Distinct rows; a unit
    under two matching factory POs keeps two.
    """
    received = inventory_items.where(
        (F.col("receivedate") >= F.lit(cfg.min_receive_date)) & (F.col("qtyreceived") == 1))
    m = _inventory_matches(received, po_items, factory_pos, cfg)
    return m.select(
        F.col("i.serialnumber").cast("string").alias("serialnumber"),
        F.col("i.cost").alias("cost"), F.col("i.ponum").alias("ponum"), "f.fponum", "f.masterfponum",
        "i.receivedate",
        K.po_style("f.alliancestylecode", "p.alliancestylecode", "p.stylenum", "p.color")
        .alias("alliancestylecode"),
    ).distinct()


# ---------------------------------------------------------------- eligible exports

def eligible_exports(enriched: DataFrame, inventory_items: DataFrame, po_items: DataFrame,
                     factory_pos: DataFrame, cfg: ClaimConfig = DEFAULT,
                     written: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Units whose latest shipment qualifies as an export in the period, with provenance.

    ``written`` may store the candidate units and return them read back. They are read
    twice, and the shipments are then aggregated once.
    """
    return eligible_from_facts(serial_facts(enriched), inventory_items, po_items, factory_pos, cfg, written)


def eligible_from_facts(facts: DataFrame, inventory_items: DataFrame, po_items: DataFrame,
                        factory_pos: DataFrame, cfg: ClaimConfig = DEFAULT,
                        written: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``eligible_exports`` from per-serial facts (``serial_facts`` or a stream's state)."""
    candidates = qualifying_latest(facts, cfg)
    return with_provenance(written(candidates) if written else candidates, inventory_items, po_items, factory_pos, cfg)


def with_provenance(cand: DataFrame, inventory_items: DataFrame, po_items: DataFrame, factory_pos: DataFrame,
                    cfg: ClaimConfig = DEFAULT, extra: Sequence[str] = ()) -> DataFrame:
    """Candidate exports with their purchase orders, without units that were held too long before they left.

    ``extra`` columns of ``cand`` are kept at the end. Provenance is traced only for the candidate serials (a semi join that Spark
    broadcasts when the candidates are few), which is equivalent to tracing every
    received unit and keeping the matches.
    """
    keys = cand.select("serialnumber_join")
    inv = inventory_items.join(
        keys, inventory_items["serialnumber"].cast("string") == keys["serialnumber_join"], "left_semi")
    prov = inventory_provenance(inv, po_items, factory_pos, cfg).alias("pv")
    j = cand.alias("e").join(prov, F.col("e.serialnumber_join") == F.col("pv.serialnumber"), "left")
    days = F.datediff(F.to_date("e.firstintlshipmentdate"), F.to_date("pv.receivedate"))
    keep = (F.col("e.firstshipmentcountry_us") == 0) | (days <= cfg.max_days_to_first_export)
    out = j.where(keep).select(
        *[F.col(f"e.{c}") for c in schemas.names(schemas.ELIGIBLE_EXPORTS)[:20]],
        F.col("e.rn").cast("int").alias("rn"),
        F.col("e.firstshipmentcountry_us"), F.col("e.firstintlshipmentdate"),
        F.round(F.col("e.ssales"), 2).alias("exportprice"),
        "pv.ponum", "pv.fponum", "pv.masterfponum", "pv.receivedate",
        F.when(F.col("e.isportfolio") == 1, F.col("pv.alliancestylecode")).otherwise(F.lit(""))
        .alias("alliancestylecode"),
        *[F.col(f"e.{c}") for c in extra],
    )
    return out.distinct()


# ---------------------------------------------------------------- outcomes

def export_outcomes(history: DataFrame, provenance: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Every shipment to a claim country with the first rule that keeps it from being claimed, or ``eligible``.

    ``history`` comes from ``serial_history``. A unit with several receipts is held too long
    only if it was by each of them, so its latest one decides.
    """
    received = provenance.groupBy(F.col("serialnumber").alias("unit")).agg(F.max("receivedate").alias("received"))
    rows = history.where(F.col("customercountrycode").isin(list(cfg.destinations)))
    rows = rows.join(received, F.col("serialnumber_join") == F.col("unit"), "left")
    fails = lambda test: ~F.coalesce(test, F.lit(False))
    held = F.datediff(F.to_date("firstintlshipmentdate"), F.to_date("received"))
    outcome = (F.when(F.col("rn") > 1, "superseded")
               .when(fails(F.col("sstatus") == cfg.shipped_status), "not_shipped")
               .when(fails(F.col("us") == 0), "not_foreign")
               .when(fails(F.col("isportfolio") == 1), "not_portfolio")
               .when(F.col("firstshipmentcountry_us") == 0, "eligible")
               .when(F.col("received").isNull(), "no_receipt")
               .when(held > cfg.max_days_to_first_export, "held_too_long")
               .otherwise("eligible"))
    return rows.select("serialnumber", "exportdate", "customercountrycode", "productcode", "ssales", outcome.alias("outcome"))
