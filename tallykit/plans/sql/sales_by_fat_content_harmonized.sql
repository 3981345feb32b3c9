-- Items sold and total sales per fat-content class: trimmed, lower-cased
-- spellings folded into Low Fat and Regular, anything else null.
WITH labelled AS (
  SELECT CASE lower(regexp_replace(item_fat_content,
                '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
           WHEN 'low fat' THEN 'Low Fat' WHEN 'lf' THEN 'Low Fat'
           WHEN 'regular' THEN 'Regular' WHEN 'reg' THEN 'Regular' END AS fat_content,
         sales
  FROM item_outlet_sales)
SELECT fat_content,
       CAST(count(*) AS BIGINT) AS total_items,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
FROM labelled
GROUP BY fat_content
ORDER BY total_sales DESC NULLS LAST
