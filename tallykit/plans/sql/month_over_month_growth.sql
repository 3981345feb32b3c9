-- Monthly sales, the previous row's total and the change in percent, rounded
-- half away from zero to one place with integer arithmetic on cents.
WITH monthly AS (
  SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, sum(sales) AS total
  FROM item_outlet_sales GROUP BY 1),
lagged AS (
  SELECT month, total, lag(total) OVER (ORDER BY month ASC NULLS LAST) AS prev
  FROM monthly),
cents AS (
  SELECT month, total, prev,
         CAST(total * 100 AS HUGEINT) AS tc, CAST(prev * 100 AS HUGEINT) AS pc
  FROM lagged)
SELECT month,
       CAST(total AS DECIMAL(22,2)) AS total,
       CAST(prev AS DECIMAL(22,2)) AS prev_month,
       CASE WHEN pc IS NOT NULL AND pc <> 0 AND tc IS NOT NULL THEN
         CAST(sign((tc - pc) * pc) * ((2 * abs(1000 * (tc - pc)) + abs(pc)) // (2 * abs(pc))) AS DOUBLE) / 10
       END AS mom_growth_pct
FROM cents
ORDER BY month ASC NULLS LAST
