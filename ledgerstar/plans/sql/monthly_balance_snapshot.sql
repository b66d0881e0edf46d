WITH raw AS (
  SELECT AccountID, TransactionID, AccountBalance, batch_no,
         CASE WHEN regexp_full_match(TransactionDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(TransactionDate, '%m/%d/%Y %H:%M') END AS ts
  FROM bronze_txn
  WHERE TransactionID IS NOT NULL AND AccountID IS NOT NULL AND AccountBalance IS NOT NULL AND NOT isnan(AccountBalance)
), ranked AS (
  SELECT *, date_trunc('month', ts) AS first_day,
         row_number() OVER (PARTITION BY AccountID, date_trunc('month', ts)
                            ORDER BY ts DESC, batch_no DESC, TransactionID DESC, AccountBalance DESC) AS nth
  FROM raw WHERE ts IS NOT NULL
), months AS (
  SELECT AccountID, first_day, count(DISTINCT TransactionID) AS transactions, max(AccountBalance) FILTER (nth = 1) AS closing
  FROM ranked GROUP BY 1, 2
), spine AS (
  SELECT AccountID, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
  FROM months GROUP BY AccountID
)
SELECT s.AccountID, CAST(year(s.first_day) * 100 + month(s.first_day) AS INTEGER) AS month,
       coalesce(m.transactions, 0) AS transactions,
       last_value(m.closing IGNORE NULLS) OVER (PARTITION BY s.AccountID ORDER BY s.first_day) AS closing_balance,
       m.closing IS NULL AS carried
FROM spine s LEFT JOIN months m ON s.AccountID = m.AccountID AND s.first_day = m.first_day
