-- The loaded table holds exactly the sales rows.
SELECT * FROM item_outlet_sales
