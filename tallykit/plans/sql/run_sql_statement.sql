-- The example statement: sale rows, outlets, sales and catalogue items per city and outlet type.
SELECT o.city, s.outlet_type, CAST(count(*) AS BIGINT) AS sale_rows,
       CAST(count(DISTINCT s.outlet_id) AS BIGINT) AS outlets,
       CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
       CAST(count(DISTINCT p.item_id) AS BIGINT) AS catalogue_items
FROM item_outlet_sales s
JOIN outlets o ON s.outlet_id = o.outlet_id
LEFT JOIN products p ON s.item_id = p.item_id
GROUP BY o.city, s.outlet_type
