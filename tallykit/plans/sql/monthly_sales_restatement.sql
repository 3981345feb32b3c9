-- Each month's sales in the table as it was when the month closed, and as it is now.
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', sold_at) AS DATE) AS month FROM item_outlet_sales WHERE sold_at IS NOT NULL),
known AS (
  SELECT m.month, s.* FROM months m JOIN item_outlet_sales s ON s.ingested_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, s.record_id ORDER BY s.ingested_at DESC) = 1),
at_close AS (
  SELECT month, count(*) AS records, sum(coalesce(sales, 0)) AS total FROM known
  WHERE date_trunc('month', sold_at) = month GROUP BY month),
current AS (
  SELECT * FROM item_outlet_sales QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1),
now AS (
  SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, count(*) AS records, sum(coalesce(sales, 0)) AS total
  FROM current WHERE sold_at IS NOT NULL GROUP BY 1)
SELECT month, CAST(coalesce(c.records, 0) AS BIGINT) AS records_at_close, CAST(coalesce(c.total, 0) AS DECIMAL(22,2)) AS sales_at_close,
       CAST(n.records AS BIGINT) AS records_now, CAST(n.total AS DECIMAL(22,2)) AS sales_now,
       CAST(n.total - coalesce(c.total, 0) AS DECIMAL(22,2)) AS restated
FROM now n LEFT JOIN at_close c USING (month)
ORDER BY month
