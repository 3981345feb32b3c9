-- Rows, distinct known outlet sizes and rows per size.
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(DISTINCT outlet_size) AS BIGINT) AS unique_x,
       CASE WHEN count(DISTINCT outlet_size) > 0
            THEN CAST(count(*) AS DOUBLE) / count(DISTINCT outlet_size) END AS average
FROM item_outlet_sales
