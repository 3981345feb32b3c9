-- Sales for each subset of the five categories and each combination of their values.
SELECT concat_ws(',', CASE WHEN grouping(outlet_type) = 0 THEN 'outlet_type' END,
                 CASE WHEN grouping(outlet_location_type) = 0 THEN 'outlet_location_type' END,
                 CASE WHEN grouping(outlet_size) = 0 THEN 'outlet_size' END,
                 CASE WHEN grouping(item_type) = 0 THEN 'item_type' END,
                 CASE WHEN grouping(item_fat_content) = 0 THEN 'item_fat_content' END) AS grouped_by,
       outlet_type, outlet_location_type, outlet_size, item_type, item_fat_content,
       count(*) AS total_items, count(DISTINCT item_id) AS distinct_items,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales, avg(sales) AS avg_sales
FROM item_outlet_sales
GROUP BY CUBE (outlet_type, outlet_location_type, outlet_size, item_type, item_fat_content)
