SELECT c.CustomerOccupation, CAST(floor(c.CustomerAge / 10) * 10 AS INTEGER) AS age_band,
       count(*) AS transactions, sum(f.TransactionAmount) AS amount,
       sum(f.TransactionAmount) / count(*) AS avg_amount
FROM wh_fact_transactions f
JOIN (SELECT * FROM wh_dim_customer WHERE customer_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY AccountID NULLS LAST, CustomerAge NULLS LAST, CustomerOccupation NULLS LAST) = 1) c ON c.customer_key = f.customer_key
GROUP BY 1, 2
