-- Items sold and total sales per fat-content label as stored, best first.
SELECT item_fat_content,
       CAST(count(*) AS BIGINT) AS total_items,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
FROM item_outlet_sales
GROUP BY item_fat_content
ORDER BY total_sales DESC NULLS LAST
