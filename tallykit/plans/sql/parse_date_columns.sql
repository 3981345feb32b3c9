-- The feed with sale_date parsed under the ISO format (the best fit here).
SELECT source_file, line_no, item_identifier, item_fat_content, item_type, item_visibility, item_weight, item_mrp, outlet_identifier, outlet_establishment_year, outlet_size, outlet_location_type, outlet_type, CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sale_date, '%Y-%m-%d') WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sale_date, '%Y-%m-%d %H:%M:%S') END AS sale_date, sales, rating, notes FROM sales_feed
