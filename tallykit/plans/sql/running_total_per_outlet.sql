-- Per outlet, monthly sales and the cumulative sum over the outlet's months.
WITH monthly AS (
  SELECT outlet_id, CAST(date_trunc('month', sold_at) AS DATE) AS month, sum(sales) AS monthly_total
  FROM item_outlet_sales WHERE sold_at IS NOT NULL GROUP BY 1, 2)
SELECT outlet_id, month,
       CAST(monthly_total AS DECIMAL(22,2)) AS monthly_total,
       CAST(sum(monthly_total) OVER (PARTITION BY outlet_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_total
FROM monthly
ORDER BY 1, 2
