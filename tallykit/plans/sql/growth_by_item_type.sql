-- Per item category, monthly sales, the previous month's total and the change
-- in percent, rounded half away from zero to one place on cents.
WITH monthly AS (
  SELECT item_type, CAST(date_trunc('month', sold_at) AS DATE) AS month, sum(sales) AS total
  FROM item_outlet_sales WHERE sold_at IS NOT NULL GROUP BY 1, 2),
lagged AS (
  SELECT item_type, month, total,
         lag(total) OVER (PARTITION BY item_type ORDER BY month) AS prev
  FROM monthly),
cents AS (
  SELECT *, CAST(total * 100 AS HUGEINT) AS tc, CAST(prev * 100 AS HUGEINT) AS pc FROM lagged)
SELECT item_type, month,
       CAST(total AS DECIMAL(22,2)) AS total,
       CAST(prev AS DECIMAL(22,2)) AS prev_total,
       CASE WHEN pc IS NOT NULL AND pc <> 0 AND tc IS NOT NULL THEN
         CAST(sign((tc - pc) * pc) * ((2 * abs(1000 * (tc - pc)) + abs(pc)) // (2 * abs(pc))) AS DOUBLE) / 10
       END AS growth_pct
FROM cents
ORDER BY 1, 2
