-- The gap-filled monthly sales series over sold_at, the table's first date column.
WITH monthly AS (
  SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, sum(sales) AS total
  FROM item_outlet_sales WHERE sold_at IS NOT NULL GROUP BY 1),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM monthly)
SELECT 'sold_at' AS date_column, last_day(m.month) AS month_end,
       CAST(coalesce(t.total, 0) AS DECIMAL(22,2)) AS total
FROM months m LEFT JOIN monthly t ON m.month = t.month
ORDER BY 2
