-- The CSV round trip gives back exactly the table's rows.
SELECT * FROM item_outlet_sales
