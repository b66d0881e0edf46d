WITH a AS (
  SELECT customer_key, count(*) AS transactions, sum(TransactionAmount) AS amount,
         min(date_key) AS first_date_key, max(date_key) AS last_date_key,
         avg(TransactionDuration) AS avg_duration
  FROM wh_fact_transactions WHERE customer_key IS NOT NULL GROUP BY customer_key
)
SELECT a.customer_key, c.AccountID, a.transactions, a.amount, a.first_date_key, a.last_date_key, a.avg_duration
FROM a LEFT JOIN (SELECT customer_key, min(AccountID) AS AccountID FROM wh_dim_customer
           WHERE customer_key IS NOT NULL GROUP BY customer_key) c
  ON c.customer_key = a.customer_key
