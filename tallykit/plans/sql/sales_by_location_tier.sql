-- Items sold and total sales per location tier, best first.
SELECT outlet_location_type,
       CAST(count(*) AS BIGINT) AS total_items,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
FROM item_outlet_sales
GROUP BY outlet_location_type
ORDER BY total_sales DESC NULLS LAST
