-- Items sold and total sales per outlet size, best first.
SELECT outlet_size,
       CAST(count(*) AS BIGINT) AS total_items,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
FROM item_outlet_sales
GROUP BY outlet_size
ORDER BY total_sales DESC NULLS LAST
