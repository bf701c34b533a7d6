"""A hand-worked scenario: three SKU lines, four entries, three PO items, ten units.

All rows are made up for the tests. Expected results were worked out by hand from
the rules: claim lines for units 101, 102, 103, 107 and 108.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from dutytrace import schemas

D = dt.date
T = dt.datetime


def _entry(entry_no, line, tariff, imported, qty, unit, value, adv, cotton=None, harbor=None):
    row = {f.name: None for f in schemas.ENTRY_LINES.fields}
    row.update(entry_no=entry_no, mot=40, importer="ACME IMPORTS", import_date=imported,
               entry_date=imported + dt.timedelta(days=2), line=line, tariff_no=tariff, quantity_1=qty,
               unit_1=unit, entered_value=value, adv_rate=adv, cotton_fee_056=cotton,
               harbor_maintenance_fee_501=harbor, description=f"goods of {entry_no}")
    return tuple(row[f.name] for f in schemas.ENTRY_LINES.fields)


def _sku(entry, sku, po, qty, hs):
    return ("FLX-" + entry, "inbound " + entry, "Dress", sku, po, float(qty), 10.0, entry, D(2023, 4, 1), hs, 1.0, "1")


SKU_LINES = [
    _sku("N1", "ACME,DRESS,AB12-F21,Sky-Blue", "m100-us ", 24, "6204.43.4030; 9903.88.15"),
    _sku("N2", "m200-mx/ACME,BOOT,CD34-S22,Black", "", 10, "6403.91.9045"),
    _sku("N3", "ACME,DRESS,EF56-F22,Red", "MASON300", 5, "6204.43.4030"),
]

ENTRY_LINES = [
    _entry("N1", "1", "6204434030", D(2023, 4, 3), 2.0, "DOZ", 480.0, 0.16, None, 0.5),
    _entry("N1", "1", "99038815", D(2023, 4, 3), None, None, 0.0, 0.075),
    _entry("N2", "1", "6403919045", D(2023, 4, 10), 10.0, "PRS", 300.0, 0.1),
    _entry("N2", "1", "99038809", D(2023, 4, 10), None, None, 0.0, 0.1),
    _entry("N3", "1", "6204434030", D(2023, 5, 1), 5.0, "NO", 100.0, 0.16, 0.25, 0.5),
    _entry("N4", "10", "4202210000", D(2023, 6, 1), 0.0, "KG", 50.0, 0.09),
    _entry("N4", "2", "4202210000", D(2023, 6, 1), 4.0, "KG", 50.0, 0.09),
]

PO_ITEMS = [
    (1, "PO1", "P1", None, "AB12 F21", "SkyBlue"),
    (2, "PO2", "P2", "cd34-s22 black", "X", "X"),
    (3, "PO3", "P3", "X", "X", "X"),
]

FACTORY_POS = [
    (1, "F1", "M100-US", "", "Received"),
    (2, "F2", "M200-MX", None, "Received"),
    (3, "F3", "MASON300", "ef56-f22 red", "Received"),
]

# serial, PO, received, Mexico serial, shipments as (country, time)
UNITS = [
    (101, "PO1", T(2023, 4, 20), 0, [("Canada", T(2023, 5, 10))]),
    (102, "PO2", T(2023, 4, 20), 1, [("United States", T(2023, 5, 1)), ("Mexico", T(2023, 6, 1))]),
    (103, "PO1", T(2022, 5, 10, 23), 0, [("United States", T(2022, 6, 1)), ("Chile", T(2023, 5, 10, 1))]),
    (104, "PO1", T(2022, 5, 9, 23), 0, [("United States", T(2022, 6, 1)), ("Chile", T(2023, 5, 10, 1))]),
    (105, "PO1", T(2023, 4, 20), 0, [("Canada", T(2023, 5, 10)), ("United States", T(2023, 8, 1))]),
    (106, "PO1", T(2023, 4, 20), 0, [("Canada", T(2023, 6, 30))]),
    (107, "PO1", T(2023, 3, 1), 0, [("Canada", T(2023, 3, 31))]),
    (108, "PO3", T(2023, 5, 10), 0, [("Canada", T(2023, 6, 1))]),
    (109, None, None, 0, [("Canada", T(2023, 5, 10))]),
    (110, "PO1", T(2023, 4, 20), 0, [("United Kingdom", T(2023, 5, 10))]),
]
PRODUCT_OF_PO = {"PO1": "P1", "PO2": "P2", "PO3": "P3", None: "P1"}

COUNTRIES = [("Canada", "CA", 0), ("Mexico", "MX", 0), ("Chile", "CL", 0), ("United States", "US", 1),
             ("United Kingdom", "GB", 0)]


def tables() -> dict[str, list[tuple]]:
    inventory, lines, shipments, orders = [], [], [], []
    sid = 1000
    for serial, po, received, mexico, ships in UNITS:
        product = PRODUCT_OF_PO[po]
        if po is not None:
            inventory.append((serial, 12.5, po, product, received, 1, mexico))
        for country, when in ships:
            sid += 1
            lines.append((f"INV{sid}", sid, sid, "shipped", country, when, f"s{serial}", product, 99.995, "WEB"))
            shipments.append((sid, sid, f"TRK{sid}", when.date() + dt.timedelta(days=3), 7.0))
            orders.append((sid, "Express"))
    return {
        "sku_lines": SKU_LINES, "entry_lines": ENTRY_LINES, "po_items": PO_ITEMS, "factory_pos": FACTORY_POS,
        "inventory_items": inventory, "shipment_lines": lines, "shipments": shipments, "sales_orders": orders,
        "products": [("P1", "Dress", 1), ("P2", "Boot", 1), ("P3", "Dress", 1)],
        "countries": COUNTRIES, "site_flags": [("WEB", "Web Store")],
    }


def write(spark: SparkSession, root: str) -> str:
    """Write the scenario as Parquet tables under ``root``; return ``root``."""
    for name, rows in tables().items():
        spark.createDataFrame(rows, schemas.SOURCES[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")
    return root
