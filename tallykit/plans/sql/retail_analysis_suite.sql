-- The six published breakdowns as (analysis, group_1, group_2, items, sales).
WITH base AS (SELECT * FROM item_outlet_sales),
it AS (
  SELECT item_type AS g1, count(*) AS n, sum(sales) AS s FROM base GROUP BY 1
  ORDER BY s DESC NULLS LAST, g1 ASC NULLS FIRST LIMIT 10),
tt AS (
  SELECT outlet_type AS g1, outlet_location_type AS g2, count(*) AS n, sum(sales) AS s FROM base GROUP BY 1, 2
  ORDER BY s DESC NULLS LAST, g1 ASC NULLS FIRST, g2 ASC NULLS FIRST LIMIT 4)
SELECT 'outlet_type' AS analysis, outlet_type AS group_1, CAST(NULL AS VARCHAR) AS group_2,
       CAST(count(*) AS BIGINT) AS total_items, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
FROM base GROUP BY outlet_type
UNION ALL
SELECT 'location_tier', outlet_location_type, NULL, count(*), sum(sales) FROM base GROUP BY outlet_location_type
UNION ALL
SELECT 'top_item_types', g1, NULL, n, s FROM it
UNION ALL
SELECT 'fat_content', item_fat_content, NULL, count(*), sum(sales) FROM base GROUP BY item_fat_content
UNION ALL
SELECT 'outlet_size', outlet_size, NULL, count(*), sum(sales) FROM base GROUP BY outlet_size
UNION ALL
SELECT 'type_tier', g1, g2, n, s FROM tt
