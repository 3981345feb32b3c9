-- Items by sales, with the share of all positive totals up to each and its class.
WITH current AS (
  SELECT * FROM item_outlet_sales QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1),
totals AS (SELECT item_id, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS total_sales FROM current GROUP BY item_id),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_sales DESC, item_id) AS sales_rank,
         sum(greatest(total_sales, 0)) OVER (ORDER BY total_sales DESC, item_id ROWS UNBOUNDED PRECEDING) AS running,
         sum(greatest(total_sales, 0)) OVER () AS whole
  FROM totals)
SELECT item_id, total_sales, sales_rank,
       CASE WHEN total_sales > 0 THEN CAST(running AS DOUBLE) / CAST(whole AS DOUBLE) END AS cumulative_share,
       CASE WHEN total_sales <= 0 THEN 'C' WHEN (running - total_sales) * 100 < whole * 80 THEN 'A'
            WHEN (running - total_sales) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
