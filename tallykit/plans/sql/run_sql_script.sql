-- The shipped script's result: monthly sales per outlet type and each type's share of the month.
WITH monthly AS (
  SELECT outlet_type, CAST(date_trunc('month', sold_at) AS DATE) AS month,
         count(*) AS sale_rows, sum(sales) AS total_sales
  FROM item_outlet_sales WHERE sold_at IS NOT NULL GROUP BY 1, 2)
SELECT outlet_type, month, CAST(sale_rows AS BIGINT) AS sale_rows,
       CAST(total_sales AS DECIMAL(22,2)) AS total_sales,
       CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY month) AS DOUBLE) AS month_share
FROM monthly
ORDER BY month, outlet_type
