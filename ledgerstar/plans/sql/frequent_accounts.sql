WITH c AS (
  SELECT customer_key, count(*) AS n FROM wh_fact_transactions WHERE customer_key IS NOT NULL GROUP BY customer_key
), t AS (SELECT count(*) AS total FROM wh_fact_transactions)
SELECT customer_key, n / total AS share FROM c, t WHERE n > 0.01 * total
