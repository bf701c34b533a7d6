"""Declared schemas of the delivered files, the source tables and the stage outputs.

Schemas are never inferred: every table is read with the types below, and every
stage returns its columns in the order given here.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

_TYPES = {"STRING": StringType, "DOUBLE": DoubleType, "INT": IntegerType, "BIGINT": LongType,
          "DATE": DateType, "TIMESTAMP_NTZ": TimestampNTZType}


def ddl(text: str) -> StructType:
    """Schema from ``name TYPE, ...`` with the flat types used here (no session needed)."""
    fields = []
    for part in " ".join(text.split()).split(","):
        name, type_name = part.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip("`"), _TYPES[type_name.upper()](), True))
    return StructType(fields)


SKU_LINES = ddl("""
    flex_id STRING, shipment_name STRING, product_name STRING, sku STRING, po_numbers STRING,
    quantity DOUBLE, average_price_per_unit DOUBLE, entry_number STRING,
    cleared_customs_date DATE, hs_code STRING, weight_kg DOUBLE, line_num STRING
""")

ENTRY_LINES = ddl("""
    entry_no STRING, mot INT, importer STRING, import_date DATE, entry_date DATE,
    entry_port STRING, reference_no STRING, cust_ref_no STRING, po_no STRING, consignee STRING,
    line STRING, gross_weight STRING, c_o STRING, c_e STRING, part_no STRING,
    part_description STRING, tariff_no STRING, spi STRING, description STRING,
    quantity_1 DOUBLE, unit_1 STRING, quantity_2 DOUBLE, unit_2 STRING, entered_value DOUBLE,
    spec_rate DOUBLE, adv_rate DOUBLE, duty DOUBLE, mpf_calculated DOUBLE, mpf_prorated DOUBLE,
    total_value DOUBLE, total_duty DOUBLE, total_mpf DOUBLE, total_hmf DOUBLE,
    total_other_fees DOUBLE, total_add DOUBLE, total_cvd DOUBLE, total_tax DOUBLE, nafta DOUBLE,
    recon_type DOUBLE, cotton_fee_056 DOUBLE, harbor_maintenance_fee_501 DOUBLE,
    liquidation_date DATE, fda_disclaim STRING
""")

PO_ITEMS = ddl("""
    id BIGINT, ponum STRING, productcode STRING, alliancestylecode STRING, stylenum STRING,
    color STRING
""")

FACTORY_POS = ddl("""
    poitem_id BIGINT, fponum STRING, masterfponum STRING, alliancestylecode STRING,
    fpostatus STRING
""")

INVENTORY_ITEMS = ddl("""
    serialnumber BIGINT, cost DOUBLE, ponum STRING, product STRING,
    receivedate TIMESTAMP_NTZ, qtyreceived INT, ismexicoserial INT
""")

SHIPMENT_LINES = ddl("""
    invoicenum STRING, transactionid BIGINT, shipmentid BIGINT, sstatus STRING,
    shippingcountry STRING, rdate TIMESTAMP_NTZ, serialnumber STRING, productcode STRING,
    ssales DOUBLE, ordertype STRING
""")

SHIPMENTS = ddl("""
    shipmentid BIGINT, transactionid BIGINT, trackingnumber STRING, deliverydate DATE,
    cost DOUBLE
""")

SALES_ORDERS = ddl("transactionid BIGINT, shippingoption STRING")
PRODUCTS = ddl("code STRING, name STRING, isportfolio INT")
COUNTRIES = ddl("country STRING, countrycode STRING, us INT")
SITE_FLAGS = ddl("ordertype STRING, sitename STRING")

SOURCES: dict[str, StructType] = {
    "sku_lines": SKU_LINES,
    "entry_lines": ENTRY_LINES,
    "po_items": PO_ITEMS,
    "factory_pos": FACTORY_POS,
    "inventory_items": INVENTORY_ITEMS,
    "shipment_lines": SHIPMENT_LINES,
    "shipments": SHIPMENTS,
    "sales_orders": SALES_ORDERS,
    "products": PRODUCTS,
    "countries": COUNTRIES,
    "site_flags": SITE_FLAGS,
}

SKU_MAP = ddl("""
    id BIGINT, flex_id STRING, shipment_name STRING, po_numbers STRING, sku STRING,
    product_name STRING, quantity DOUBLE, entry_number STRING, cleared_customs_date DATE,
    hs_code_raw STRING, hs_code_parsed STRING, hs_code_clean STRING, hs_code2 STRING,
    alliancestylecode STRING, masterfponum STRING, productcode STRING
""")

IMPORTS_FINAL = ddl("""
    entry_no STRING, entry_port STRING, import_date DATE, importer STRING, total_value DOUBLE,
    total_duty DOUBLE, total_mpf DOUBLE, total_hmf DOUBLE, line STRING, hs_code STRING,
    hs_code2 STRING, quantity_1 DOUBLE, unit_1 STRING, entered_value DOUBLE, adv_rate DOUBLE,
    adv_rate2 DOUBLE, other_fees DOUBLE, po_numbers STRING, flex_id STRING, productcode STRING,
    alliancestylecode STRING, description STRING, skuquantity DOUBLE, sku_uom STRING,
    importunitprice DOUBLE, entry_date DATE
""")

ENRICHED_SHIPMENTS = ddl("""
    sitename STRING, invoice STRING, transactionid BIGINT, shipmentid BIGINT,
    trackingnumber STRING, sstatus STRING, customercountry STRING, customercountrycode STRING,
    us INT, dispatchdate DATE, exportdate DATE, deliverydate DATE, serialnumber_join STRING,
    serialnumber STRING, productcode STRING, ssales DOUBLE, cost DOUBLE, productname STRING,
    isportfolio INT, shippingoption STRING, rdate TIMESTAMP_NTZ
""")

ELIGIBLE_EXPORTS = ddl("""
    sitename STRING, invoice STRING, transactionid BIGINT, shipmentid BIGINT,
    trackingnumber STRING, sstatus STRING, customercountry STRING, customercountrycode STRING,
    us INT, dispatchdate DATE, exportdate DATE, deliverydate DATE, serialnumber_join STRING,
    serialnumber STRING, productcode STRING, ssales DOUBLE, cost DOUBLE, productname STRING,
    isportfolio INT, shippingoption STRING, rn INT, firstshipmentcountry_us INT,
    firstintlshipmentdate TIMESTAMP_NTZ, exportprice DOUBLE, ponum STRING, fponum STRING,
    masterfponum STRING, receivedate TIMESTAMP_NTZ, alliancestylecode STRING
""")

CLAIM_LINES = ddl("""
    pull_date DATE, exporter STRING, exportdate DATE, carrier STRING, trackingnumber STRING,
    destination STRING, productcode STRING, invoice STRING, serialnumber STRING,
    tracking2 STRING, qty INT, unitofmeasure STRING, hs_code STRING, hs_code2 STRING,
    description STRING, exportprice DOUBLE, unit_1 STRING, entry_no STRING, substituted INT,
    alliancestylecode STRING, import_date DATE, importdescription STRING, deliverydate DATE
""")


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
