-- Rows beyond the first of each group of identical rows.
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM item_outlet_sales)) AS BIGINT) AS duplicate_rows FROM item_outlet_sales
