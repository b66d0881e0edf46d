WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, dayname(d) AS day_name
  FROM generate_series(DATE '2019-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)
)
SELECT cal.day_name, j.Channel, t.TransactionType, count(*) AS transactions, sum(f.TransactionAmount) AS amount
FROM wh_fact_transactions f
JOIN cal ON cal.date_key = f.date_key
JOIN wh_dim_junk j ON j.junk_key = f.junk_key
JOIN wh_dim_transaction_type t ON t.transaction_type_key = f.transaction_type_key
GROUP BY 1, 2, 3
