WITH r AS (
  SELECT * FROM wh_fact_transactions WHERE TransactionID IS NOT NULL AND customer_key IS NOT NULL
), s AS (
  SELECT customer_key, avg(TransactionAmount) AS account_mean, stddev_pop(TransactionAmount) AS account_std
  FROM r GROUP BY customer_key HAVING count(*) >= 10
)
SELECT r.TransactionID, r.customer_key, r.TransactionAmount, s.account_mean, s.account_std
FROM r JOIN s USING (customer_key)
WHERE r.TransactionAmount > s.account_mean + 3 * s.account_std
