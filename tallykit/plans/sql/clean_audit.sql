-- Profiles of the export before cleaning and of the cleaning job's output after it.
WITH raw AS (SELECT item_identifier, item_fat_content, item_type, item_visibility, item_weight, item_mrp, outlet_identifier, outlet_establishment_year, outlet_size, outlet_location_type, outlet_type, sale_date, sales, rating, notes FROM sales_feed),
cleaned AS (
SELECT regexp_replace(item_identifier, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS item_identifier,
       regexp_replace(item_fat_content, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS item_fat_content,
       regexp_replace(item_type, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS item_type,
       CASE WHEN regexp_full_match(regexp_replace(regexp_replace(item_visibility, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(regexp_replace(item_visibility, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g') AS DOUBLE) END AS item_visibility,
       CASE WHEN regexp_full_match(regexp_replace(regexp_replace(item_weight, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(regexp_replace(item_weight, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g') AS DOUBLE) END AS item_weight,
       CASE WHEN regexp_full_match(regexp_replace(regexp_replace(item_mrp, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(regexp_replace(item_mrp, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g') AS DOUBLE) END AS item_mrp,
       regexp_replace(outlet_identifier, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS outlet_identifier,
       CASE WHEN regexp_full_match(regexp_replace(regexp_replace(outlet_establishment_year, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g'), '[+-]?\d+') THEN TRY_CAST(regexp_replace(regexp_replace(outlet_establishment_year, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g') AS BIGINT) END AS outlet_establishment_year,
       regexp_replace(outlet_size, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS outlet_size,
       regexp_replace(outlet_location_type, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS outlet_location_type,
       regexp_replace(outlet_type, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS outlet_type,
       CASE WHEN regexp_full_match((regexp_replace(sale_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '\d{4}-\d{2}-\d{2}') THEN try_strptime((regexp_replace(sale_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '%Y-%m-%d') WHEN regexp_full_match((regexp_replace(sale_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime((regexp_replace(sale_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '%Y-%m-%d %H:%M:%S') END AS sale_date,
       CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sales, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(regexp_replace(sales, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g') AS DOUBLE) END AS sales,
       CASE WHEN regexp_full_match(regexp_replace(regexp_replace(rating, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(regexp_replace(rating, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,€£%]', '', 'g') AS DOUBLE) END AS rating
FROM (SELECT DISTINCT * FROM (SELECT CASE WHEN item_identifier IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE item_identifier END AS item_identifier, CASE WHEN item_fat_content IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE item_fat_content END AS item_fat_content, CASE WHEN item_type IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE item_type END AS item_type, CASE WHEN item_visibility IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE item_visibility END AS item_visibility, CASE WHEN item_weight IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE item_weight END AS item_weight, CASE WHEN item_mrp IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE item_mrp END AS item_mrp, CASE WHEN outlet_identifier IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outlet_identifier END AS outlet_identifier, CASE WHEN outlet_establishment_year IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outlet_establishment_year END AS outlet_establishment_year, CASE WHEN outlet_size IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outlet_size END AS outlet_size, CASE WHEN outlet_location_type IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outlet_location_type END AS outlet_location_type, CASE WHEN outlet_type IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outlet_type END AS outlet_type, CASE WHEN sale_date IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE sale_date END AS sale_date, CASE WHEN sales IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE sales END AS sales, CASE WHEN rating IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE rating END AS rating, CASE WHEN notes IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE notes END AS notes FROM sales_feed) WHERE NOT (item_identifier IS NULL AND item_fat_content IS NULL AND item_type IS NULL AND item_visibility IS NULL AND item_weight IS NULL AND item_mrp IS NULL AND outlet_identifier IS NULL AND outlet_establishment_year IS NULL AND outlet_size IS NULL AND outlet_location_type IS NULL AND outlet_type IS NULL AND sale_date IS NULL AND sales IS NULL AND rating IS NULL AND notes IS NULL)))
SELECT 'before' AS stage, 'item_identifier' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_identifier) AS BIGINT) AS null_count, CAST(count(DISTINCT item_identifier) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'item_fat_content' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_fat_content) AS BIGINT) AS null_count, CAST(count(DISTINCT item_fat_content) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'item_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_type) AS BIGINT) AS null_count, CAST(count(DISTINCT item_type) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'item_visibility' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_visibility) AS BIGINT) AS null_count, CAST(count(DISTINCT item_visibility) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'item_weight' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_weight) AS BIGINT) AS null_count, CAST(count(DISTINCT item_weight) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'item_mrp' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_mrp) AS BIGINT) AS null_count, CAST(count(DISTINCT item_mrp) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'outlet_identifier' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_identifier) AS BIGINT) AS null_count, CAST(count(DISTINCT outlet_identifier) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'outlet_establishment_year' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_establishment_year) AS BIGINT) AS null_count, CAST(count(DISTINCT outlet_establishment_year) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'outlet_size' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_size) AS BIGINT) AS null_count, CAST(count(DISTINCT outlet_size) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'outlet_location_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_location_type) AS BIGINT) AS null_count, CAST(count(DISTINCT outlet_location_type) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'outlet_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_type) AS BIGINT) AS null_count, CAST(count(DISTINCT outlet_type) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'sale_date' AS column_name, 'string' AS data_type, CAST(count(*) - count(sale_date) AS BIGINT) AS null_count, CAST(count(DISTINCT sale_date) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'sales' AS column_name, 'string' AS data_type, CAST(count(*) - count(sales) AS BIGINT) AS null_count, CAST(count(DISTINCT sales) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'rating' AS column_name, 'string' AS data_type, CAST(count(*) - count(rating) AS BIGINT) AS null_count, CAST(count(DISTINCT rating) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'before' AS stage, 'notes' AS column_name, 'string' AS data_type, CAST(count(*) - count(notes) AS BIGINT) AS null_count, CAST(count(DISTINCT notes) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicate_rows FROM raw
UNION ALL
SELECT 'after' AS stage, 'item_identifier' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_identifier) AS BIGINT) AS null_count, CAST(count(DISTINCT item_identifier) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'item_fat_content' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_fat_content) AS BIGINT) AS null_count, CAST(count(DISTINCT item_fat_content) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'item_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(item_type) AS BIGINT) AS null_count, CAST(count(DISTINCT item_type) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'item_visibility' AS column_name, 'double' AS data_type, CAST(count(*) - count(item_visibility) AS BIGINT) AS null_count, CAST(count(DISTINCT item_visibility) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'item_weight' AS column_name, 'double' AS data_type, CAST(count(*) - count(item_weight) AS BIGINT) AS null_count, CAST(count(DISTINCT item_weight) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'item_mrp' AS column_name, 'double' AS data_type, CAST(count(*) - count(item_mrp) AS BIGINT) AS null_count, CAST(count(DISTINCT item_mrp) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'outlet_identifier' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_identifier) AS BIGINT) AS null_count, CAST(count(DISTINCT outlet_identifier) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'outlet_establishment_year' AS column_name, 'bigint' AS data_type, CAST(count(*) - count(outlet_establishment_year) AS BIGINT) AS null_count, CAST(count(DISTINCT outlet_establishment_year) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'outlet_size' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_size) AS BIGINT) AS null_count, CAST(count(DISTINCT outlet_size) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'outlet_location_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_location_type) AS BIGINT) AS null_count, CAST(count(DISTINCT outlet_location_type) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'outlet_type' AS column_name, 'string' AS data_type, CAST(count(*) - count(outlet_type) AS BIGINT) AS null_count, CAST(count(DISTINCT outlet_type) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'sale_date' AS column_name, 'timestamp_ntz' AS data_type, CAST(count(*) - count(sale_date) AS BIGINT) AS null_count, CAST(count(DISTINCT sale_date) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'sales' AS column_name, 'double' AS data_type, CAST(count(*) - count(sales) AS BIGINT) AS null_count, CAST(count(DISTINCT sales) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
UNION ALL
SELECT 'after' AS stage, 'rating' AS column_name, 'double' AS data_type, CAST(count(*) - count(rating) AS BIGINT) AS null_count, CAST(count(DISTINCT rating) AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS BIGINT) AS duplicate_rows FROM cleaned
