-- Dashboard figures for x = item_type, y = sales: kpi, top-20 bars, top-10
-- shares and the gap-filled monthly series labelled by month end.
WITH per AS (
  SELECT item_type AS x, coalesce(sum(sales), 0) AS bar FROM item_outlet_sales
  WHERE item_type IS NOT NULL GROUP BY 1),
bars AS (SELECT x, bar FROM per ORDER BY bar DESC, x ASC LIMIT 20),
pie AS (SELECT x, bar FROM bars ORDER BY bar DESC, x ASC LIMIT 10),
monthly AS (
  SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, sum(sales) AS total
  FROM item_outlet_sales WHERE sold_at IS NOT NULL GROUP BY 1),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM monthly)
SELECT 'kpi' AS section, 'total_rows' AS label, CAST(count(*) AS DOUBLE) AS value FROM item_outlet_sales
UNION ALL SELECT 'kpi', 'unique_x', CAST(count(DISTINCT item_type) AS DOUBLE) FROM item_outlet_sales
UNION ALL SELECT 'kpi', 'avg_y', CAST(sum(sales) AS DOUBLE) / count(sales) FROM item_outlet_sales
UNION ALL SELECT 'kpi', 'total_y', CAST(coalesce(sum(sales), 0) AS DOUBLE) FROM item_outlet_sales
UNION ALL SELECT 'bar', x, CAST(bar AS DOUBLE) FROM bars
UNION ALL SELECT 'pie', x, CAST(bar AS DOUBLE) / CAST((SELECT sum(bar) FROM pie) AS DOUBLE) FROM pie
UNION ALL
SELECT 'monthly', strftime(last_day(m.month), '%Y-%m-%d'), CAST(coalesce(t.total, 0) AS DOUBLE)
FROM months m LEFT JOIN monthly t ON m.month = t.month
