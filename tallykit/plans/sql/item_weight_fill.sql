-- Sale rows with missing weights filled from the catalogue.
WITH ref AS (SELECT item_id, max(item_weight) AS w FROM products GROUP BY item_id)
SELECT s.record_id, s.ingested_at, s.item_id, coalesce(s.item_weight, r.w) AS item_weight,
       (s.item_weight IS NULL AND r.w IS NOT NULL) AS filled
FROM item_outlet_sales s LEFT JOIN ref r ON s.item_id = r.item_id
