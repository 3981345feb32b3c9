-- The loaded table's name and row count.
SELECT 'retail_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM item_outlet_sales
