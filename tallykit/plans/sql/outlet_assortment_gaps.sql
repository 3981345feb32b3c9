-- The 20 best-selling items of its outlet type that an open outlet never sold.
WITH current AS (
  SELECT * FROM item_outlet_sales QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1),
best AS (
  SELECT o.outlet_type, c.item_id, sum(c.sales) AS type_sales,
         row_number() OVER (PARTITION BY o.outlet_type ORDER BY sum(c.sales) DESC, c.item_id) AS type_rank
  FROM current c JOIN outlets o ON c.outlet_id = o.outlet_id
  GROUP BY o.outlet_type, c.item_id HAVING sum(c.sales) IS NOT NULL)
SELECT o.outlet_id, b.item_id, CAST(b.type_rank AS INTEGER) AS type_rank, CAST(b.type_sales AS DECIMAL(22,2)) AS type_sales
FROM outlets o JOIN best b ON o.outlet_type = b.outlet_type AND b.type_rank <= 20
WHERE o.closed_on IS NULL
  AND NOT EXISTS (SELECT 1 FROM current c WHERE c.outlet_id = o.outlet_id AND c.item_id = b.item_id)
