-- Sales from 2024-01-01 on with their outlet's city, unknown outlets kept.
SELECT s.outlet_id, s.record_id, s.sales, o.city
FROM item_outlet_sales s LEFT JOIN outlets o ON s.outlet_id = o.outlet_id
WHERE s.sold_at >= TIMESTAMP '2024-01-01 00:00:00'
ORDER BY s.sold_at, s.record_id, s.ingested_at
