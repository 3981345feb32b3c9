-- Each item of the catalogue or of the current sales, with its details, sales, reach and best outlet.
WITH current AS (
  SELECT * FROM item_outlet_sales QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1),
items AS (SELECT item_id FROM current UNION SELECT item_id FROM products),
best AS (
  SELECT item_id, outlet_id FROM current GROUP BY item_id, outlet_id
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sum(coalesce(sales, 0)) DESC, outlet_id) = 1),
sold AS (
  SELECT item_id, count(*) AS records, count(DISTINCT outlet_id) AS outlets, sum(sales) AS total_sales,
         min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
  FROM current GROUP BY item_id)
SELECT i.item_id, p.item_name, p.brand, coalesce(s.records, 0) AS records, coalesce(s.outlets, 0) AS outlets,
       CAST(coalesce(s.total_sales, 0) AS DECIMAL(22,2)) AS total_sales, s.first_sold_at, s.last_sold_at, b.outlet_id AS best_outlet_id
FROM items i
LEFT JOIN (SELECT DISTINCT item_id, item_name, brand FROM products) p USING (item_id)
LEFT JOIN sold s USING (item_id) LEFT JOIN best b USING (item_id)
