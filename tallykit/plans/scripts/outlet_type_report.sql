-- Monthly sales per outlet type with each type's share of the month.
CREATE OR REPLACE TEMPORARY VIEW dated_sales AS
SELECT outlet_type, trunc(CAST(sold_at AS DATE), 'MM') AS month, sales
FROM item_outlet_sales
WHERE sold_at IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW monthly_type_sales AS
SELECT outlet_type, month, count(*) AS sale_rows, sum(sales) AS total_sales
FROM dated_sales
GROUP BY outlet_type, month;

SELECT outlet_type, month, sale_rows, total_sales,
       CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY month) AS DOUBLE) AS month_share
FROM monthly_type_sales
ORDER BY month, outlet_type;
