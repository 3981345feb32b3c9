-- The feed without notes, the only column null in every row.
SELECT source_file, line_no, item_identifier, item_fat_content, item_type, item_visibility, item_weight, item_mrp, outlet_identifier, outlet_establishment_year, outlet_size, outlet_location_type, outlet_type, sale_date, sales, rating FROM sales_feed
