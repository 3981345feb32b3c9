-- The three tables loaded into the empty database.
SELECT name FROM (VALUES ('item_outlet_sales'), ('outlets'), ('products')) AS t(name)
