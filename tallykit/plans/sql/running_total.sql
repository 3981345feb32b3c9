-- Monthly sales and their cumulative sum; the null month sorts last.
WITH monthly AS (
  SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, sum(sales) AS monthly_total
  FROM item_outlet_sales GROUP BY 1)
SELECT month,
       CAST(monthly_total AS DECIMAL(22,2)) AS monthly_total,
       CAST(sum(monthly_total) OVER (ORDER BY month ASC NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_total
FROM monthly
ORDER BY month ASC NULLS LAST
