-- Per column of the sales table: type, nulls, null percent (one place, half
-- to even, integer arithmetic) and distinct non-null values.
SELECT 'record_id' AS column_name, 'bigint' AS data_type, CAST(count(*) - count(record_id) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(record_id)) * 1000 - ((count(*) - count(record_id)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(record_id)) * 1000 - ((count(*) - count(record_id)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(record_id)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(record_id)) * 1000 // count(*) + 1 ELSE (count(*) - count(record_id)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT record_id) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'item_id' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_id) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_id)) * 1000 - ((count(*) - count(item_id)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_id)) * 1000 - ((count(*) - count(item_id)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_id)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_id)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_id)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_id) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'outlet_id' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_id) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(outlet_id)) * 1000 - ((count(*) - count(outlet_id)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(outlet_id)) * 1000 - ((count(*) - count(outlet_id)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(outlet_id)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(outlet_id)) * 1000 // count(*) + 1 ELSE (count(*) - count(outlet_id)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT outlet_id) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'item_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_type) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_type)) * 1000 - ((count(*) - count(item_type)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_type)) * 1000 - ((count(*) - count(item_type)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_type)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_type)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_type)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_type) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'item_fat_content' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_fat_content) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_fat_content)) * 1000 - ((count(*) - count(item_fat_content)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_fat_content)) * 1000 - ((count(*) - count(item_fat_content)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_fat_content)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_fat_content)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_fat_content)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_fat_content) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'item_visibility' AS column_name, 'double' AS data_type, CAST(count(*) - count(item_visibility) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_visibility)) * 1000 - ((count(*) - count(item_visibility)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_visibility)) * 1000 - ((count(*) - count(item_visibility)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_visibility)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_visibility)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_visibility)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_visibility) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'item_weight' AS column_name, 'double' AS data_type, CAST(count(*) - count(item_weight) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_weight)) * 1000 - ((count(*) - count(item_weight)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_weight)) * 1000 - ((count(*) - count(item_weight)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_weight)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_weight)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_weight)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_weight) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'item_mrp' AS column_name, 'double' AS data_type, CAST(count(*) - count(item_mrp) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(item_mrp)) * 1000 - ((count(*) - count(item_mrp)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(item_mrp)) * 1000 - ((count(*) - count(item_mrp)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(item_mrp)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(item_mrp)) * 1000 // count(*) + 1 ELSE (count(*) - count(item_mrp)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT item_mrp) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'outlet_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_type) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(outlet_type)) * 1000 - ((count(*) - count(outlet_type)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(outlet_type)) * 1000 - ((count(*) - count(outlet_type)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(outlet_type)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(outlet_type)) * 1000 // count(*) + 1 ELSE (count(*) - count(outlet_type)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT outlet_type) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'outlet_location_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_location_type) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(outlet_location_type)) * 1000 - ((count(*) - count(outlet_location_type)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(outlet_location_type)) * 1000 - ((count(*) - count(outlet_location_type)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(outlet_location_type)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(outlet_location_type)) * 1000 // count(*) + 1 ELSE (count(*) - count(outlet_location_type)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT outlet_location_type) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'outlet_size' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_size) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(outlet_size)) * 1000 - ((count(*) - count(outlet_size)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(outlet_size)) * 1000 - ((count(*) - count(outlet_size)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(outlet_size)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(outlet_size)) * 1000 // count(*) + 1 ELSE (count(*) - count(outlet_size)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT outlet_size) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'establishment_year' AS column_name, 'int' AS data_type, CAST(count(*) - count(establishment_year) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(establishment_year)) * 1000 - ((count(*) - count(establishment_year)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(establishment_year)) * 1000 - ((count(*) - count(establishment_year)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(establishment_year)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(establishment_year)) * 1000 // count(*) + 1 ELSE (count(*) - count(establishment_year)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT establishment_year) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'sales' AS column_name, 'decimal(12,2)' AS data_type, CAST(count(*) - count(sales) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(sales)) * 1000 - ((count(*) - count(sales)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(sales)) * 1000 - ((count(*) - count(sales)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(sales)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(sales)) * 1000 // count(*) + 1 ELSE (count(*) - count(sales)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT sales) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'rating' AS column_name, 'double' AS data_type, CAST(count(*) - count(rating) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(rating)) * 1000 - ((count(*) - count(rating)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(rating)) * 1000 - ((count(*) - count(rating)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(rating)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(rating)) * 1000 // count(*) + 1 ELSE (count(*) - count(rating)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT rating) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'sold_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(count(*) - count(sold_at) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(sold_at)) * 1000 - ((count(*) - count(sold_at)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(sold_at)) * 1000 - ((count(*) - count(sold_at)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(sold_at)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(sold_at)) * 1000 // count(*) + 1 ELSE (count(*) - count(sold_at)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT sold_at) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'ingested_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(count(*) - count(ingested_at) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(ingested_at)) * 1000 - ((count(*) - count(ingested_at)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(ingested_at)) * 1000 - ((count(*) - count(ingested_at)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(ingested_at)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(ingested_at)) * 1000 // count(*) + 1 ELSE (count(*) - count(ingested_at)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT ingested_at) AS BIGINT) AS distinct_count FROM item_outlet_sales
UNION ALL
SELECT 'load_batch' AS column_name, 'int' AS data_type, CAST(count(*) - count(load_batch) AS BIGINT) AS null_count, CAST(CASE WHEN 2 * ((count(*) - count(load_batch)) * 1000 - ((count(*) - count(load_batch)) * 1000 // count(*)) * count(*)) > count(*) OR (2 * ((count(*) - count(load_batch)) * 1000 - ((count(*) - count(load_batch)) * 1000 // count(*)) * count(*)) = count(*) AND ((count(*) - count(load_batch)) * 1000 // count(*)) % 2 = 1) THEN (count(*) - count(load_batch)) * 1000 // count(*) + 1 ELSE (count(*) - count(load_batch)) * 1000 // count(*) END AS DOUBLE) / 10 AS null_pct, CAST(count(DISTINCT load_batch) AS BIGINT) AS distinct_count FROM item_outlet_sales
