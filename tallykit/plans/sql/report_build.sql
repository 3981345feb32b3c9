-- Report figures for x = outlet_type, y = sales: kpi, top-15 groups and the
-- shares of the first eight.
WITH per AS (
  SELECT outlet_type AS x, coalesce(sum(sales), 0) AS s FROM item_outlet_sales
  WHERE outlet_type IS NOT NULL GROUP BY 1),
top AS (SELECT x, s FROM per ORDER BY s DESC, x ASC LIMIT 15),
share AS (SELECT x, s FROM top ORDER BY s DESC, x ASC LIMIT 8)
SELECT 'kpi' AS section, 'total_rows' AS label, CAST(count(*) AS DOUBLE) AS value FROM item_outlet_sales
UNION ALL SELECT 'kpi', 'unique_x', CAST(count(DISTINCT outlet_type) AS DOUBLE) FROM item_outlet_sales
UNION ALL SELECT 'kpi', 'total_y', CAST(coalesce(sum(sales), 0) AS DOUBLE) FROM item_outlet_sales
UNION ALL SELECT 'kpi', 'avg_y', CAST(sum(sales) AS DOUBLE) / count(sales) FROM item_outlet_sales
UNION ALL SELECT 'top', x, CAST(s AS DOUBLE) FROM top
UNION ALL SELECT 'share', x, CAST(s AS DOUBLE) / CAST((SELECT sum(s) FROM share) AS DOUBLE) FROM share
