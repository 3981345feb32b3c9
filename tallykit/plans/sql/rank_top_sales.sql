-- Sale rows whose rank by amount over the whole table is at most ten.
SELECT item_type, sales, CAST(rnk AS INTEGER) AS rank
FROM (SELECT item_type, sales, rank() OVER (ORDER BY sales DESC NULLS LAST) AS rnk
      FROM item_outlet_sales)
WHERE rnk <= 10
