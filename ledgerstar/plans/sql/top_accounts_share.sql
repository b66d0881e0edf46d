WITH c AS (
  SELECT customer_key, count(*) AS transactions FROM wh_fact_transactions
  WHERE customer_key IS NOT NULL GROUP BY customer_key
)
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, customer_key ASC) AS INTEGER) AS rank,
       customer_key, transactions,
       transactions / (SELECT count(*) FROM wh_fact_transactions) AS share
FROM c QUALIFY rank <= 5
