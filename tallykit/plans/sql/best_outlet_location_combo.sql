-- The four best (outlet type, location tier) pairs by total sales.
SELECT outlet_type, outlet_location_type, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
FROM item_outlet_sales
GROUP BY outlet_type, outlet_location_type
ORDER BY total_sales DESC NULLS LAST, outlet_type ASC NULLS FIRST, outlet_location_type ASC NULLS FIRST
LIMIT 4
