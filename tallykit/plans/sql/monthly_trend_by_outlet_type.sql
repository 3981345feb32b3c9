-- Rows and total sales per outlet type and calendar month of sold_at.
SELECT outlet_type,
       CAST(date_trunc('month', sold_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS records,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total
FROM item_outlet_sales
WHERE sold_at IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
