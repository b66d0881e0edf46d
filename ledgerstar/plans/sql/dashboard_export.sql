SELECT f.TransactionID, d.day AS date, dayname(d.day) AS day_name, dayofweek(d.day) IN (0, 6) AS is_weekend,
       c.AccountID, c.CustomerAge, c.CustomerOccupation, l.Location, t.TransactionType, j.Channel, j.MerchantID,
       f.TransactionAmount, f.TransactionDuration, f.AccountBalance, f.LoginAttempts
FROM wh_fact_transactions f
LEFT JOIN (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS day) d
       ON CAST(strftime(d.day, '%Y%m%d') AS INTEGER) = f.date_key
LEFT JOIN (SELECT * FROM wh_dim_customer WHERE customer_key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY AccountID NULLS LAST, CustomerAge NULLS LAST, CustomerOccupation NULLS LAST) = 1) c
       ON c.customer_key = f.customer_key
LEFT JOIN wh_dim_location l ON l.location_key = f.location_key
LEFT JOIN wh_dim_transaction_type t ON t.transaction_type_key = f.transaction_type_key
LEFT JOIN wh_dim_junk j ON j.junk_key = f.junk_key
