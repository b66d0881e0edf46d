SELECT TransactionDate, date_key, coalesce(date_key BETWEEN 20190101 AND 20301231, false) AS in_calendar
FROM (SELECT TransactionDate, CAST(year(CASE WHEN regexp_full_match(TransactionDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(TransactionDate, '%m/%d/%Y %H:%M') END) * 10000 + month(CASE WHEN regexp_full_match(TransactionDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(TransactionDate, '%m/%d/%Y %H:%M') END) * 100 + day(CASE WHEN regexp_full_match(TransactionDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(TransactionDate, '%m/%d/%Y %H:%M') END) AS INTEGER) AS date_key FROM (SELECT DISTINCT TransactionDate FROM bronze_txn))
