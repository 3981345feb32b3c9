-- Dashboard and report figures of the catalogue by brand, for the text measure item_fat_content.
WITH totals AS (SELECT count(*) AS n, count(DISTINCT brand) AS brands FROM products),
per_brand AS (SELECT brand AS label, count(*) AS n, count(item_fat_content) AS known FROM products WHERE brand IS NOT NULL GROUP BY brand),
bar AS (SELECT label, known AS v, row_number() OVER (ORDER BY known DESC, label) AS place FROM per_brand),
top AS (SELECT label, n AS v, row_number() OVER (ORDER BY n DESC, label) AS place FROM per_brand)
SELECT page, section, label, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'dashboard' AS page, 'kpi' AS section, 'total_rows' AS label, CAST(n AS DOUBLE) AS value FROM totals
  UNION ALL SELECT 'dashboard', 'kpi', 'unique_x', brands FROM totals
  UNION ALL SELECT 'dashboard', 'bar', label, v FROM bar WHERE place <= 20
  UNION ALL SELECT 'dashboard', 'pie', label, v / nullif(sum(v) OVER (), 0) FROM bar WHERE place <= 10
  UNION ALL SELECT 'report', 'kpi', 'total_rows', n FROM totals
  UNION ALL SELECT 'report', 'kpi', 'unique_x', brands FROM totals
  UNION ALL SELECT 'report', 'kpi', 'total_y', n FROM totals
  UNION ALL SELECT 'report', 'kpi', 'avg_y', n / nullif(brands, 0) FROM totals
  UNION ALL SELECT 'report', 'top', label, v FROM top WHERE place <= 15
  UNION ALL SELECT 'report', 'share', label, v / nullif(sum(v) OVER (), 0) FROM top WHERE place <= 8)
