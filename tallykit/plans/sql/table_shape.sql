-- Rows and columns of the sales table.
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(17 AS INTEGER) AS column_count FROM item_outlet_sales
