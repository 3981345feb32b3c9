-- Total sales, mean sale, items sold and mean rating; the means are rounded
-- half away from zero to two places with integer arithmetic.
WITH k AS (
  SELECT sum(sales) AS total_sales, count(sales) AS n_sales, count(*) AS total_items,
         sum(CAST(round(rating * 1000000) AS HUGEINT)) AS rating_micro, count(rating) AS n_rating
  FROM item_outlet_sales)
SELECT CAST(total_sales AS DECIMAL(22,2)) AS total_sales,
       CASE WHEN n_sales > 0 THEN
         CAST(sign(total_sales) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) + n_sales) // (2 * n_sales)) AS DOUBLE) / 100
       END AS avg_sales,
       CAST(total_items AS BIGINT) AS total_items,
       CASE WHEN n_rating > 0 THEN
         CAST(sign(rating_micro) * ((2 * abs(rating_micro) + n_rating * 10000) // (2 * n_rating * 10000)) AS DOUBLE) / 100
       END AS avg_rating
FROM k
