-- One row per group of identical sale rows.
SELECT DISTINCT * FROM item_outlet_sales
