-- The feed with its mostly-numeric text columns converted.
SELECT source_file, line_no, item_identifier, item_fat_content, item_type, CASE WHEN regexp_full_match(regexp_replace(item_visibility, '[$,€£%]', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(item_visibility, '[$,€£%]', '', 'g') AS DOUBLE) END AS item_visibility, CASE WHEN regexp_full_match(regexp_replace(item_weight, '[$,€£%]', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(item_weight, '[$,€£%]', '', 'g') AS DOUBLE) END AS item_weight, CASE WHEN regexp_full_match(regexp_replace(item_mrp, '[$,€£%]', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(item_mrp, '[$,€£%]', '', 'g') AS DOUBLE) END AS item_mrp, outlet_identifier, CASE WHEN regexp_full_match(regexp_replace(outlet_establishment_year, '[$,€£%]', '', 'g'), '[+-]?\d+') THEN TRY_CAST(regexp_replace(outlet_establishment_year, '[$,€£%]', '', 'g') AS BIGINT) END AS outlet_establishment_year, outlet_size, outlet_location_type, outlet_type, sale_date, CASE WHEN regexp_full_match(regexp_replace(sales, '[$,€£%]', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(sales, '[$,€£%]', '', 'g') AS DOUBLE) END AS sales, CASE WHEN regexp_full_match(regexp_replace(rating, '[$,€£%]', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(rating, '[$,€£%]', '', 'g') AS DOUBLE) END AS rating, notes FROM sales_feed
