-- The inspect report of the 15 export columns as stored.
WITH export AS (SELECT item_identifier, item_fat_content, item_type, item_visibility, item_weight, item_mrp, outlet_identifier, outlet_establishment_year, outlet_size, outlet_location_type, outlet_type, sale_date, sales, rating, notes FROM sales_feed)
SELECT 'item_identifier' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_identifier) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_identifier)) * 1000 - ((count(*) - count(item_identifier)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_identifier)) * 1000 - ((count(*) - count(item_identifier)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_identifier)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_identifier)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_identifier)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_identifier) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'item_fat_content' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_fat_content) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_fat_content)) * 1000 - ((count(*) - count(item_fat_content)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_fat_content)) * 1000 - ((count(*) - count(item_fat_content)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_fat_content)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_fat_content)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_fat_content)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_fat_content) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'item_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_type) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_type)) * 1000 - ((count(*) - count(item_type)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_type)) * 1000 - ((count(*) - count(item_type)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_type)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_type)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_type)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_type) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'item_visibility' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_visibility) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_visibility)) * 1000 - ((count(*) - count(item_visibility)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_visibility)) * 1000 - ((count(*) - count(item_visibility)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_visibility)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_visibility)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_visibility)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_visibility) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'item_weight' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_weight) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_weight)) * 1000 - ((count(*) - count(item_weight)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_weight)) * 1000 - ((count(*) - count(item_weight)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_weight)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_weight)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_weight)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_weight) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'item_mrp' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_mrp) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_mrp)) * 1000 - ((count(*) - count(item_mrp)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_mrp)) * 1000 - ((count(*) - count(item_mrp)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_mrp)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_mrp)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_mrp)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_mrp) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'outlet_identifier' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_identifier) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(outlet_identifier)) * 1000 - ((count(*) - count(outlet_identifier)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(outlet_identifier)) * 1000 - ((count(*) - count(outlet_identifier)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(outlet_identifier)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(outlet_identifier)) * 1000 // count(*) + 1 ELSE (count(*) - count(outlet_identifier)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT outlet_identifier) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'outlet_establishment_year' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_establishment_year) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(outlet_establishment_year)) * 1000 - ((count(*) - count(outlet_establishment_year)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(outlet_establishment_year)) * 1000 - ((count(*) - count(outlet_establishment_year)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(outlet_establishment_year)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(outlet_establishment_year)) * 1000 // count(*) + 1 ELSE (count(*) - count(outlet_establishment_year)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT outlet_establishment_year) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'outlet_size' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_size) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(outlet_size)) * 1000 - ((count(*) - count(outlet_size)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(outlet_size)) * 1000 - ((count(*) - count(outlet_size)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(outlet_size)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(outlet_size)) * 1000 // count(*) + 1 ELSE (count(*) - count(outlet_size)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT outlet_size) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'outlet_location_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_location_type) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(outlet_location_type)) * 1000 - ((count(*) - count(outlet_location_type)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(outlet_location_type)) * 1000 - ((count(*) - count(outlet_location_type)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(outlet_location_type)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(outlet_location_type)) * 1000 // count(*) + 1 ELSE (count(*) - count(outlet_location_type)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT outlet_location_type) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'outlet_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_type) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(outlet_type)) * 1000 - ((count(*) - count(outlet_type)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(outlet_type)) * 1000 - ((count(*) - count(outlet_type)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(outlet_type)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(outlet_type)) * 1000 // count(*) + 1 ELSE (count(*) - count(outlet_type)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT outlet_type) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'sale_date' AS column_name, 'string' AS data_type, CAST(count(*) - count(sale_date) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(sale_date)) * 1000 - ((count(*) - count(sale_date)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(sale_date)) * 1000 - ((count(*) - count(sale_date)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(sale_date)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(sale_date)) * 1000 // count(*) + 1 ELSE (count(*) - count(sale_date)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT sale_date) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'sales' AS column_name, 'string' AS data_type, CAST(count(*) - count(sales) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(sales)) * 1000 - ((count(*) - count(sales)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(sales)) * 1000 - ((count(*) - count(sales)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(sales)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(sales)) * 1000 // count(*) + 1 ELSE (count(*) - count(sales)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT sales) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'rating' AS column_name, 'string' AS data_type, CAST(count(*) - count(rating) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(rating)) * 1000 - ((count(*) - count(rating)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(rating)) * 1000 - ((count(*) - count(rating)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(rating)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(rating)) * 1000 // count(*) + 1 ELSE (count(*) - count(rating)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT rating) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
UNION ALL
SELECT 'notes' AS column_name, 'string' AS data_type, CAST(count(*) - count(notes) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(notes)) * 1000 - ((count(*) - count(notes)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(notes)) * 1000 - ((count(*) - count(notes)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(notes)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(notes)) * 1000 // count(*) + 1 ELSE (count(*) - count(notes)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT notes) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(15 AS BIGINT) AS total_columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM export)) AS BIGINT) AS duplicate_rows FROM export
