-- The ten leading item categories by sales and each one's share of their sum.
WITH top AS (
  SELECT item_type, coalesce(sum(sales), 0) AS total
  FROM item_outlet_sales WHERE item_type IS NOT NULL
  GROUP BY item_type ORDER BY total DESC, item_type ASC LIMIT 10)
SELECT item_type, CAST(total AS DECIMAL(22,2)) AS total,
       CASE WHEN sum(total) OVER () <> 0
            THEN CAST(total AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) END AS share
FROM top
ORDER BY total DESC, item_type ASC
