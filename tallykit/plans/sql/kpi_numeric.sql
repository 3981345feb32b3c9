-- Rows, distinct outlets, total sales (0 when none) and mean sale, unrounded.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT outlet_id) AS BIGINT) AS unique_x,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS total_y,
       CAST(sum(sales) AS DOUBLE) / count(sales) AS avg_y
FROM item_outlet_sales
