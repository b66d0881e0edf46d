WITH c AS (
  SELECT CASE WHEN date_key IS NULL THEN 'null' WHEN date_key < 20190101 THEN 'before'
              WHEN date_key > 20301231 THEN 'after' ELSE 'inside' END AS category, date_key
  FROM wh_fact_transactions
), cats AS (SELECT * FROM (VALUES ('null'), ('before'), ('after'), ('inside')) v(category))
SELECT cats.category, count(c.category) AS rows, min(c.date_key) AS min_date_key, max(c.date_key) AS max_date_key
FROM cats LEFT JOIN c USING (category) GROUP BY cats.category
