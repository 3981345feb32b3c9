-- Sale rows whose rank by amount within their item category is at most ten.
SELECT item_type, sales, CAST(rnk AS INTEGER) AS rank
FROM (SELECT item_type, sales,
             rank() OVER (PARTITION BY item_type ORDER BY sales DESC NULLS LAST) AS rnk
      FROM item_outlet_sales)
WHERE rnk <= 10
