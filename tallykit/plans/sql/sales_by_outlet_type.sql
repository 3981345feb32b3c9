-- Items sold, exact total and mean sale (rounded half away from zero on cents) per outlet type.
SELECT outlet_type,
       CAST(count(*) AS BIGINT) AS total_items,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales,
       CASE WHEN count(sales) > 0 THEN CAST(sign(sum(sales)) * ((2 * abs(CAST(sum(sales) * 100 AS HUGEINT)) + count(sales)) // (2 * count(sales))) AS DOUBLE) / 100 END AS avg_sales
FROM item_outlet_sales
GROUP BY outlet_type
ORDER BY total_sales DESC NULLS LAST
