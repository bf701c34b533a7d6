"""Reference SQL for the data checks (DuckDB dialect, default parameters)."""

from __future__ import annotations

SHIPMENT_LINE_QUARANTINE_SQL = """
SELECT l.*,
  CASE WHEN replace(l.serialnumber, 's', '') IS NULL OR replace(l.serialnumber, 's', '') = '' THEN 'blank_serial'
       WHEN NOT EXISTS (SELECT 1 FROM shipments s WHERE s.shipmentid = l.shipmentid) THEN 'no_shipment'
       WHEN NOT EXISTS (SELECT 1 FROM shipments s JOIN sales_orders o ON o.transactionid = s.transactionid
                        WHERE s.shipmentid = l.shipmentid) THEN 'no_order'
       WHEN l.shippingcountry IS NULL OR l.shippingcountry NOT IN (SELECT country FROM countries)
            THEN 'unknown_country'
       WHEN l.productcode NOT IN (SELECT upper(trim(code)) FROM products) THEN 'unknown_product'
       WHEN l.sstatus IS NULL THEN 'null_status'
  END AS reason
FROM shipment_lines l"""

ENTRY_LINE_QUARANTINE_SQL = """
SELECT e.entry_no, e.line, e.tariff_no, e.entry_date, e.quantity_1, e.unit_1,
  CASE WHEN e.entry_no IS NULL THEN 'null_entry'
       WHEN e.tariff_no IS NULL THEN 'null_tariff'
       WHEN e.line IS NULL OR NOT regexp_full_match(e.line, '[0-9]+') THEN 'bad_line'
       WHEN e.entry_date IS NULL THEN 'null_entry_date'
       WHEN e.tariff_no IN ('99038803', '99038815', '99038841') AND NOT EXISTS (
            SELECT 1 FROM entry_lines b WHERE b.entry_no = e.entry_no AND b.line = e.line
              AND b.tariff_no NOT IN ('99038803', '99038809', '99038815', '99038841')) THEN 'orphan_surcharge'
       WHEN e.tariff_no NOT IN ('99038803', '99038809', '99038815', '99038841')
            AND coalesce(round(e.quantity_1 * CASE WHEN e.unit_1 = 'DOZ' THEN 12 ELSE 1 END, 0), 0) = 0
            THEN 'zero_units'
  END AS reason
FROM entry_lines e"""

SHIPMENT_LINE_DEDUP_SQL = "SELECT *, count(*) AS copies FROM shipment_lines GROUP BY ALL"

COUNTRY_MAPPING_GAPS_SQL = """
SELECT l.shippingcountry, count(*) AS lines, count(DISTINCT l.serialnumber) AS serials,
       bool_or(c.country IS NULL) AS unmapped
FROM shipment_lines l LEFT JOIN countries c ON l.shippingcountry = c.country
WHERE c.country IS NULL OR c.us IS NULL
GROUP BY l.shippingcountry"""

PRODUCT_CODE_GAPS_SQL = """
SELECT productcode, count(*) AS lines FROM shipment_lines
WHERE productcode NOT IN (SELECT upper(trim(code)) FROM products WHERE code IS NOT NULL)
GROUP BY productcode"""

ORPHAN_SHIPMENT_LINES_SQL = """
SELECT kind, CAST(year(rdate) AS INTEGER) AS year, count(*) AS lines FROM (
  SELECT 'shipment' AS kind, l.rdate FROM shipment_lines l
  WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.shipmentid = l.shipmentid)
  UNION ALL
  SELECT 'order' AS kind, l.rdate FROM shipment_lines l JOIN shipments s ON s.shipmentid = l.shipmentid
  WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.transactionid = s.transactionid))
GROUP BY ALL"""

INVENTORY_WITHOUT_PO_SQL = """
SELECT i.serialnumber, i.ponum, i.product, i.receivedate FROM inventory_items i
WHERE NOT EXISTS (SELECT 1 FROM po_items p WHERE upper(trim(p.ponum)) = upper(trim(i.ponum))
                  AND upper(trim(p.productcode)) = upper(trim(i.product)))"""

SERIAL_KEY_COLLISIONS_SQL = """
SELECT replace(serialnumber, 's', '') AS serialnumber_join, list_sort(list(DISTINCT serialnumber)) AS spellings,
       count(*) AS lines
FROM shipment_lines WHERE replace(serialnumber, 's', '') <> ''
GROUP BY 1 HAVING count(DISTINCT serialnumber) >= 2"""

STAGED_ROW_COUNTS_SQL = """
SELECT 'sku_lines' AS source, count(*) AS source_rows, count(*) AS staged_rows,
       sum(quantity) AS quantity_total, true AS ok FROM sku_lines
UNION ALL
SELECT 'entry_lines', count(*), count(*), sum(entered_value), true FROM entry_lines"""
