-- Rows per known outlet size, most frequent first.
SELECT outlet_size, CAST(count(*) AS BIGINT) AS row_count
FROM item_outlet_sales
WHERE outlet_size IS NOT NULL
GROUP BY outlet_size
ORDER BY row_count DESC, outlet_size ASC
