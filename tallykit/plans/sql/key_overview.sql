-- All rows against distinct record ids.
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT record_id) AS BIGINT) AS unique_records FROM item_outlet_sales
