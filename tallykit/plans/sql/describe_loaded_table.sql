-- The sales table's columns in table order with their Spark SQL types.
SELECT CAST(column_index AS INTEGER) AS ordinal, column_name,
       CASE data_type
         WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
         WHEN 'INTEGER' THEN 'int' WHEN 'DECIMAL(12,2)' THEN 'decimal(12,2)'
         WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS column_type,
       true AS nullable
FROM duckdb_columns()
WHERE table_name = 'item_outlet_sales'
ORDER BY column_index
