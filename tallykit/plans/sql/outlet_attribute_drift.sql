-- Outlets whose copied attributes in sale rows disagree with the master.
SELECT s.outlet_id,
       CAST(sum(CASE WHEN s.outlet_type IS DISTINCT FROM o.outlet_type
                  OR s.outlet_location_type IS DISTINCT FROM o.outlet_location_type
                  OR s.outlet_size IS DISTINCT FROM o.outlet_size
                  OR s.establishment_year IS DISTINCT FROM o.establishment_year THEN 1 ELSE 0 END) AS BIGINT) AS mismatched_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM item_outlet_sales s JOIN outlets o ON s.outlet_id = o.outlet_id
GROUP BY s.outlet_id
HAVING sum(CASE WHEN s.outlet_type IS DISTINCT FROM o.outlet_type
                  OR s.outlet_location_type IS DISTINCT FROM o.outlet_location_type
                  OR s.outlet_size IS DISTINCT FROM o.outlet_size
                  OR s.establishment_year IS DISTINCT FROM o.establishment_year THEN 1 ELSE 0 END) > 0
ORDER BY s.outlet_id
