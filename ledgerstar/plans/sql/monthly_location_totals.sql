SELECT CAST(floor(f.date_key / 100) AS INTEGER) AS month, l.Location,
       count(*) AS transactions, sum(f.TransactionAmount) AS amount,
       sum(f.TransactionAmount) / count(*) AS avg_amount
FROM wh_fact_transactions f LEFT JOIN wh_dim_location l ON l.location_key = f.location_key
WHERE f.date_key IS NOT NULL GROUP BY 1, 2
