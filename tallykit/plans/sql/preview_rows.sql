-- The first ten rows by record id and arrival time.
SELECT * FROM item_outlet_sales
ORDER BY record_id ASC, ingested_at ASC
LIMIT 10
