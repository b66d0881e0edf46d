SELECT date_key, count(*) AS transactions, sum(TransactionAmount) AS amount,
       count(DISTINCT customer_key) AS accounts
FROM wh_fact_transactions WHERE date_key IS NOT NULL GROUP BY date_key
