-- Feed rows with at least one export value.
SELECT * FROM sales_feed WHERE NOT (item_identifier IS NULL AND item_fat_content IS NULL AND item_type IS NULL AND item_visibility IS NULL AND item_weight IS NULL AND item_mrp IS NULL AND outlet_identifier IS NULL AND outlet_establishment_year IS NULL AND outlet_size IS NULL AND outlet_location_type IS NULL AND outlet_type IS NULL AND sale_date IS NULL AND sales IS NULL AND rating IS NULL AND notes IS NULL)
