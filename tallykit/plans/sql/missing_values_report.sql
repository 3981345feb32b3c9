-- Nulls and null percent (one place, half away from zero) of every column.
SELECT * FROM (
SELECT 'record_id' AS column_name, CAST(count(*) - count(record_id) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(record_id)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'item_id' AS column_name, CAST(count(*) - count(item_id) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(item_id)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'outlet_id' AS column_name, CAST(count(*) - count(outlet_id) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(outlet_id)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'item_type' AS column_name, CAST(count(*) - count(item_type) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(item_type)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'item_fat_content' AS column_name, CAST(count(*) - count(item_fat_content) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(item_fat_content)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'item_visibility' AS column_name, CAST(count(*) - count(item_visibility) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(item_visibility)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'item_weight' AS column_name, CAST(count(*) - count(item_weight) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(item_weight)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'item_mrp' AS column_name, CAST(count(*) - count(item_mrp) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(item_mrp)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'outlet_type' AS column_name, CAST(count(*) - count(outlet_type) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(outlet_type)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'outlet_location_type' AS column_name, CAST(count(*) - count(outlet_location_type) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(outlet_location_type)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'outlet_size' AS column_name, CAST(count(*) - count(outlet_size) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(outlet_size)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'establishment_year' AS column_name, CAST(count(*) - count(establishment_year) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(establishment_year)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'sales' AS column_name, CAST(count(*) - count(sales) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(sales)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'rating' AS column_name, CAST(count(*) - count(rating) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(rating)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'sold_at' AS column_name, CAST(count(*) - count(sold_at) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(sold_at)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'ingested_at' AS column_name, CAST(count(*) - count(ingested_at) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(ingested_at)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
UNION ALL
SELECT 'load_batch' AS column_name, CAST(count(*) - count(load_batch) AS BIGINT) AS null_count, CAST((2 * (count(*) - count(load_batch)) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS null_pct FROM item_outlet_sales
) ORDER BY null_pct DESC, column_name
