-- Rows with a known outlet size per outlet type, the 20 largest.
SELECT outlet_type, CAST(count(outlet_size) AS BIGINT) AS value_count
FROM item_outlet_sales
WHERE outlet_type IS NOT NULL
GROUP BY outlet_type
ORDER BY value_count DESC, outlet_type ASC
LIMIT 20
