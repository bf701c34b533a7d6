"""Reference SQL for the final tables of the streaming jobs (DuckDB dialect).

A stream that has consumed every line must leave the same rows as these batch
queries over the whole table.
"""

from __future__ import annotations

STREAMING_SERIAL_LATEST_SHIPMENT_SQL = """
SELECT serialnumber_join, rdate, shipmentid, sstatus, shippingcountry, shipments FROM (
  SELECT replace(serialnumber, 's', '') AS serialnumber_join, rdate, shipmentid, sstatus, shippingcountry,
         count(*) OVER (PARTITION BY replace(serialnumber, 's', '')) AS shipments,
         row_number() OVER (PARTITION BY replace(serialnumber, 's', '')
                            ORDER BY rdate DESC, shipmentid DESC, invoicenum DESC,
                                     sstatus DESC NULLS LAST, shippingcountry DESC NULLS LAST) AS rn
  FROM shipment_lines WHERE replace(serialnumber, 's', '') <> '')
WHERE rn = 1"""

STREAMING_ENTRY_INGEST_SQL = "SELECT * FROM entry_lines WHERE entry_no IS NOT NULL"
