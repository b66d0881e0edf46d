WITH m AS (
  SELECT j.Channel, f.LoginAttempts, count(*) AS transactions, sum(f.TransactionAmount) AS amount
  FROM wh_fact_transactions f JOIN wh_dim_junk j ON j.junk_key = f.junk_key GROUP BY 1, 2
)
SELECT Channel, LoginAttempts, transactions,
       transactions / sum(transactions) OVER (PARTITION BY Channel) AS share,
       amount / transactions AS avg_amount
FROM m
