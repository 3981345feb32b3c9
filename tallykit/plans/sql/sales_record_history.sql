-- Every version of each sale record, from its arrival until the next one that changed anything.
WITH deliveries AS (SELECT DISTINCT * FROM item_outlet_sales),
compared AS (
  SELECT *, row_number() OVER w AS delivery,
         concat_ws(',', CASE WHEN item_id IS DISTINCT FROM lag(item_id) OVER w THEN 'item_id' END,
         CASE WHEN outlet_id IS DISTINCT FROM lag(outlet_id) OVER w THEN 'outlet_id' END,
         CASE WHEN item_type IS DISTINCT FROM lag(item_type) OVER w THEN 'item_type' END,
         CASE WHEN item_fat_content IS DISTINCT FROM lag(item_fat_content) OVER w THEN 'item_fat_content' END,
         CASE WHEN item_visibility IS DISTINCT FROM lag(item_visibility) OVER w THEN 'item_visibility' END,
         CASE WHEN item_weight IS DISTINCT FROM lag(item_weight) OVER w THEN 'item_weight' END,
         CASE WHEN item_mrp IS DISTINCT FROM lag(item_mrp) OVER w THEN 'item_mrp' END,
         CASE WHEN outlet_type IS DISTINCT FROM lag(outlet_type) OVER w THEN 'outlet_type' END,
         CASE WHEN outlet_location_type IS DISTINCT FROM lag(outlet_location_type) OVER w THEN 'outlet_location_type' END,
         CASE WHEN outlet_size IS DISTINCT FROM lag(outlet_size) OVER w THEN 'outlet_size' END,
         CASE WHEN establishment_year IS DISTINCT FROM lag(establishment_year) OVER w THEN 'establishment_year' END,
         CASE WHEN sales IS DISTINCT FROM lag(sales) OVER w THEN 'sales' END,
         CASE WHEN rating IS DISTINCT FROM lag(rating) OVER w THEN 'rating' END,
         CASE WHEN sold_at IS DISTINCT FROM lag(sold_at) OVER w THEN 'sold_at' END) AS changes
  FROM deliveries WINDOW w AS (PARTITION BY record_id ORDER BY ingested_at))
SELECT record_id, CAST(row_number() OVER v AS INTEGER) AS version, ingested_at AS valid_from, lead(ingested_at) OVER v AS valid_to,
       CASE WHEN delivery = 1 THEN '' ELSE changes END AS changed,
       item_id, outlet_id, item_type, item_fat_content, item_visibility, item_weight, item_mrp, outlet_type, outlet_location_type, outlet_size, establishment_year, sales, rating, sold_at
FROM compared WHERE delivery = 1 OR changes <> ''
WINDOW v AS (PARTITION BY record_id ORDER BY ingested_at)
