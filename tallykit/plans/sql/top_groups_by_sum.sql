-- The 20 items with the largest sales totals (0 when all null), ties by id.
SELECT item_id, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS total
FROM item_outlet_sales
WHERE item_id IS NOT NULL
GROUP BY item_id
ORDER BY total DESC, item_id ASC
LIMIT 20
