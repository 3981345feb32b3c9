-- Rows, exact total and mean sale per item category; the mean is rounded half
-- away from zero in whole cents with integer arithmetic.
SELECT item_type,
       CAST(count(*) AS BIGINT) AS record_count,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_amount,
       CASE WHEN count(sales) > 0 THEN
         CAST(sign(sum(sales)) * ((2 * abs(CAST(sum(sales) * 100 AS HUGEINT)) + count(sales)) // (2 * count(sales))) AS DOUBLE) / 100
       END AS avg_amount
FROM item_outlet_sales
GROUP BY item_type
ORDER BY total_amount DESC NULLS LAST
