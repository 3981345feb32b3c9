-- Outlets with sales, items sold and total sales per outlet city; unknown
-- outlets form a null city.
SELECT o.city,
       CAST(count(DISTINCT s.outlet_id) AS BIGINT) AS outlets_with_sales,
       CAST(count(*) AS BIGINT) AS total_items,
       CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales
FROM item_outlet_sales s LEFT JOIN outlets o ON s.outlet_id = o.outlet_id
GROUP BY o.city
ORDER BY total_sales DESC NULLS LAST
