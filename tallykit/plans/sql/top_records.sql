-- The ten whole rows with the largest sales, in a total order.
SELECT * FROM item_outlet_sales
ORDER BY sales DESC NULLS LAST, record_id ASC, ingested_at ASC
LIMIT 10
