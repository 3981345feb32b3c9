-- The row with the latest arrival of every record.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS rn
  FROM item_outlet_sales)
WHERE rn = 1
