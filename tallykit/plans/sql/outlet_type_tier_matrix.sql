-- Total sales per outlet type, one column per location tier plus all tiers.
SELECT outlet_type,
       CAST(sum(CASE WHEN outlet_location_type = 'Tier 1' THEN sales END) AS DECIMAL(22,2)) AS tier_1,
       CAST(sum(CASE WHEN outlet_location_type = 'Tier 2' THEN sales END) AS DECIMAL(22,2)) AS tier_2,
       CAST(sum(CASE WHEN outlet_location_type = 'Tier 3' THEN sales END) AS DECIMAL(22,2)) AS tier_3,
       CAST(sum(sales) AS DECIMAL(22,2)) AS all_tiers
FROM item_outlet_sales
GROUP BY outlet_type
ORDER BY outlet_type
