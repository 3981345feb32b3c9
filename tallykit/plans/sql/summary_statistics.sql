-- count, mean and sample deviation (two places), extremes and exact
-- interpolated quartiles of the sale amounts.
SELECT CAST(count(sales) AS BIGINT) AS count,
       CASE WHEN count(sales) > 0 THEN
         CAST(sign(sum(sales)) * ((2 * abs(CAST(sum(sales) * 100 AS HUGEINT)) + count(sales)) // (2 * count(sales))) AS DOUBLE) / 100
       END AS mean,
       round(stddev_samp(CAST(sales AS DOUBLE)), 2) AS std_dev,
       CAST(min(sales) AS DOUBLE) AS min,
       quantile_cont(CAST(sales AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(sales AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(sales AS DOUBLE), 0.75) AS p75,
       CAST(max(sales) AS DOUBLE) AS max
FROM item_outlet_sales
