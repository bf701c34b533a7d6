"""What the reports return, in SQL (DuckDB dialect, default parameters).

Tables named after a job, such as ``claim_lines``, hold that job's result.
"""

from __future__ import annotations

PERIOD_EXPORT = "exportdate >= DATE '2023-04-01' AND exportdate < DATE '2023-07-01'"
DESTS = "('CA', 'CL', 'MX')"

CLAIM_SUMMARY_BY_DESTINATION_SQL = """
SELECT exporter, destination, count(*) AS lines, count(DISTINCT serialnumber) AS serials,
       count(DISTINCT entry_no) AS entries, sum(exportprice) AS export_value
FROM claim_lines GROUP BY exporter, destination"""

CLAIM_SUMMARY_BY_HS_CODE_SQL = """
SELECT hs_code, hs_code2, count(*) AS lines, sum(exportprice) AS export_value,
       min(exportdate) AS first_export, max(exportdate) AS last_export
FROM claim_lines GROUP BY hs_code, hs_code2"""

DUPLICATE_CLAIM_SERIALS_SQL = """
SELECT serialnumber, count(*) AS lines, count(DISTINCT entry_no) AS entries
FROM claim_lines GROUP BY serialnumber HAVING count(*) >= 2"""

CLAIMS_BEFORE_IMPORT_SQL = """
SELECT serialnumber, entry_no, exportdate, import_date, CAST(date_diff('day', exportdate, import_date) AS INTEGER)
       AS days_early
FROM claim_lines WHERE exportdate < import_date"""

BLOCKED_ENTRY_CLAIMS_SQL = """
SELECT serialnumber, entry_no, hs_code, exportdate FROM claim_lines
WHERE entry_no IN (SELECT entry_number FROM blocked_entries WHERE entry_number IS NOT NULL)"""

OVER_CLAIMED_IMPORT_LINES_SQL = """
SELECT c.entry_no, c.hs_code, c.claimed, u.imported
FROM (SELECT entry_no, hs_code, count(*) AS claimed FROM claim_lines GROUP BY ALL) c
LEFT JOIN (SELECT entry_no, hs_code, sum(units) AS imported FROM entry_unit_quantities GROUP BY ALL) u
  ON c.entry_no = u.entry_no AND c.hs_code = u.hs_code
WHERE u.imported IS NULL OR c.claimed > u.imported"""

UNMATCHED_ELIGIBLE_EXPORTS_SQL = f"""
SELECT DISTINCT serialnumber, invoice, exportdate, customercountrycode, productcode, masterfponum,
       alliancestylecode,
       CASE WHEN masterfponum IS NULL THEN 'no_provenance'
            WHEN alliancestylecode IS NULL OR alliancestylecode = '' THEN 'no_style'
            ELSE 'no_import' END AS reason
FROM eligible_exports e
WHERE isportfolio = 1 AND {PERIOD_EXPORT} AND customercountrycode IN {DESTS}
  AND NOT EXISTS (SELECT 1 FROM latest_imports h WHERE h.po_numbers = e.masterfponum
                  AND h.alliancestylecode = e.alliancestylecode)"""

MONTHLY_EXPORTS_BY_SITE_SQL = """
SELECT date_trunc('month', exportdate) :: DATE AS month, sitename, customercountrycode, count(*) AS lines,
       count(DISTINCT serialnumber_join) AS serials, sum(ssales) AS sales
FROM serial_history WHERE sstatus = 'shipped' AND us = 0 GROUP BY ALL"""

APPROX_DISTINCT_EXPORTED_SERIALS_SQL = """
SELECT customercountrycode, date_trunc('month', exportdate) :: DATE AS month,
       count(DISTINCT serialnumber_join) AS serials_est
FROM serial_history WHERE sstatus = 'shipped' AND us = 0 GROUP BY ALL"""

SERIAL_SHIPMENT_SUMMARY_SQL = """
SELECT serialnumber_join, count(*) AS shipments, min(rdate) AS first_dispatch, max(rdate) AS last_dispatch,
       coalesce(list_sort(list(DISTINCT customercountrycode) FILTER (WHERE customercountrycode IS NOT NULL)),
                []::VARCHAR[]) AS countries,
       max(CASE WHEN rn = 1 THEN sstatus END) AS last_status,
       count(*) FILTER (WHERE us = 0) AS foreign_shipments
FROM serial_history GROUP BY serialnumber_join"""

RETURNS_BEFORE_EXPORT_SQL = """
SELECT serialnumber_join, count(*) FILTER (WHERE sstatus = 'returned' AND rn > 1) AS returns,
       max(CASE WHEN rn = 1 THEN customercountrycode END) AS last_country
FROM serial_history
WHERE serialnumber_join IN (SELECT serialnumber_join FROM serial_history
                            WHERE rn = 1 AND sstatus = 'shipped' AND us = 0)
GROUP BY serialnumber_join
HAVING count(*) FILTER (WHERE sstatus = 'returned' AND rn > 1) > 0"""

EXPORT_VALUE_BY_PRODUCT_SQL = f"""
SELECT productcode, units, value, CAST(dense_rank() OVER (ORDER BY value DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT productcode, count(DISTINCT serialnumber_join) AS units,
             sum(CAST(round(CAST(ssales AS DECIMAL(18, 6)), 2) AS DOUBLE)) AS value
      FROM serial_history
      WHERE rn = 1 AND us = 0 AND sstatus = 'shipped' AND customercountrycode IN {DESTS} AND {PERIOD_EXPORT}
      GROUP BY productcode)"""

FIRST_INTERNATIONAL_SHIPMENT_SQL = """
SELECT s.serialnumber_join, p.receivedate, s.firstintlshipmentdate,
       CAST(date_diff('day', CAST(p.receivedate AS DATE), CAST(s.firstintlshipmentdate AS DATE)) AS INTEGER)
           AS days_to_export,
       s.firstshipmentcountry_us AS first_shipment_us
FROM (SELECT DISTINCT serialnumber_join, firstintlshipmentdate, firstshipmentcountry_us FROM serial_history
      WHERE firstintlshipmentdate IS NOT NULL) s
LEFT JOIN inventory_provenance p ON s.serialnumber_join = p.serialnumber"""

IMPORT_DUTY_BY_QUARTER_SQL = """
SELECT date_trunc('quarter', entry_date) :: DATE AS quarter, c_o, count(DISTINCT entry_no) AS entries,
       count(*) FILTER (WHERE tariff_no NOT LIKE '9903%') AS base_lines,
       sum(entered_value) AS entered_value, sum(duty) AS duty
FROM (SELECT DISTINCT * FROM entry_lines) WHERE entry_date IS NOT NULL GROUP BY ALL"""

TOP_IMPORT_STYLES_SQL = """
SELECT alliancestylecode, sum(skuquantity) AS units FROM eligible_imports
WHERE alliancestylecode IS NOT NULL GROUP BY alliancestylecode
ORDER BY units DESC NULLS LAST, alliancestylecode LIMIT 10"""

IMPORT_UNIT_PRICE_BY_CODE_SQL = """
SELECT hs_code, date_trunc('quarter', import_date) :: DATE AS quarter, count(*) AS lines,
       avg(importunitprice) AS avg_price, min(importunitprice) AS min_price, max(importunitprice) AS max_price
FROM (SELECT tariff_no AS hs_code, import_date,
             entered_value / nullif(round(if(unit_1 = 'DOZ', 12, 1) * quantity_1), 0) AS importunitprice
      FROM entry_lines
      WHERE import_date >= DATE '2020-04-01' AND tariff_no NOT IN ('99038803', '99038809', '99038815', '99038841'))
WHERE importunitprice IS NOT NULL GROUP BY ALL"""

HS_CODE_CATALOG_SQL = """
SELECT hs_code_clean, hs_code2, count(*) AS lines, count(DISTINCT entry_number) AS entries
FROM sku_map GROUP BY ALL"""

SKU_LINES_WITHOUT_PRODUCT_SQL = """
SELECT entry_number, count(*) AS rows, count(*) FILTER (WHERE productcode IS NULL) AS unmatched,
       sum(quantity) FILTER (WHERE productcode IS NULL) AS unmatched_quantity
FROM sku_map GROUP BY entry_number HAVING count(*) FILTER (WHERE productcode IS NULL) > 0"""

IMPORT_LINES_WITHOUT_SKUS_SQL = """
SELECT entry_no, line, hs_code, hs_code2, entry_date, entered_value FROM imports_final
WHERE flex_id IS NULL AND po_numbers IS NULL AND productcode IS NULL AND alliancestylecode IS NULL"""

SERIAL_REGION_MISMATCH_SQL = """
WITH regions AS (
  SELECT poitem_id, list_sort(list(DISTINCT if(upper(trim(masterfponum)) LIKE '%-MX', '-MX', '-US'))) AS factory_regions
  FROM factory_pos WHERE fpostatus = 'Received' GROUP BY poitem_id)
SELECT DISTINCT serialnumber, po_item_id, if(ismexicoserial = 1, '-MX', '-US') AS unit_region, factory_regions
FROM match_factory_region JOIN inventory_items USING (serialnumber) JOIN regions ON poitem_id = po_item_id
WHERE fponum IS NULL"""
