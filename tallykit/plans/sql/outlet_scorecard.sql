-- Per outlet of the master: items, total, mean sale and mean rating (rounded
-- half away from zero on cents) and share of the sum over all sale rows.
WITH per AS (
  SELECT outlet_id, count(*) AS items, sum(sales) AS total_sales, count(sales) AS n_sales,
         sum(CAST(round(rating * 1000000) AS HUGEINT)) AS rating_micro, count(rating) AS n_rating
  FROM item_outlet_sales GROUP BY outlet_id),
grand AS (SELECT sum(sales) AS g FROM item_outlet_sales)
SELECT o.outlet_id, o.outlet_type, o.city,
       CAST(coalesce(p.items, 0) AS BIGINT) AS items,
       CAST(p.total_sales AS DECIMAL(22,2)) AS total_sales,
       CASE WHEN p.n_sales > 0 THEN
         CAST(sign(p.total_sales) * ((2 * abs(CAST(p.total_sales * 100 AS HUGEINT)) + p.n_sales) // (2 * p.n_sales)) AS DOUBLE) / 100
       END AS avg_sales,
       CASE WHEN p.n_rating > 0 THEN
         CAST(sign(p.rating_micro) * ((2 * abs(p.rating_micro) + p.n_rating * 10000) // (2 * p.n_rating * 10000)) AS DOUBLE) / 100
       END AS avg_rating,
       CAST(p.total_sales AS DOUBLE) / CAST(grand.g AS DOUBLE) AS sales_share
FROM outlets o LEFT JOIN per p ON o.outlet_id = p.outlet_id, grand
ORDER BY o.outlet_id
