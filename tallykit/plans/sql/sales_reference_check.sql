-- Sale rows naming an unknown (or null) item or outlet, with the reason.
WITH flagged AS (
  SELECT s.record_id, s.ingested_at, s.item_id, s.outlet_id,
         s.item_id IS NULL OR s.item_id NOT IN (SELECT item_id FROM products WHERE item_id IS NOT NULL) AS bad_item,
         s.outlet_id IS NULL OR s.outlet_id NOT IN (SELECT outlet_id FROM outlets WHERE outlet_id IS NOT NULL) AS bad_outlet
  FROM item_outlet_sales s)
SELECT record_id, ingested_at, item_id, outlet_id,
       CASE WHEN bad_item AND bad_outlet THEN 'both' WHEN bad_item THEN 'unknown_item' ELSE 'unknown_outlet' END AS reason
FROM flagged
WHERE bad_item OR bad_outlet
