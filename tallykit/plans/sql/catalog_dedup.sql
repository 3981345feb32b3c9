-- The item catalogue without exact repeats.
SELECT DISTINCT * FROM products
