-- The ten item categories with the highest total sales, ties by name.
SELECT item_type, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
FROM item_outlet_sales
GROUP BY item_type
ORDER BY total_sales DESC NULLS LAST, item_type ASC NULLS FIRST
LIMIT 10
