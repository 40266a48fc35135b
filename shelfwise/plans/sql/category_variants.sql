WITH s AS (SELECT category, count(*) AS rows,
                  lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS group_key
           FROM raw_products WHERE category IS NOT NULL GROUP BY category),
g AS (SELECT group_key FROM s GROUP BY group_key HAVING count(*) >= 2)
SELECT s.group_key, s.category AS spelling, s.rows FROM s JOIN g USING (group_key)
