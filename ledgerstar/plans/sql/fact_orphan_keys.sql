WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
  FROM generate_series(DATE '2019-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)
), checks AS (
  SELECT 'customer_key' AS key_column, f.customer_key AS k,
         f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_customer d WHERE d.customer_key = f.customer_key) AS orphan
  FROM wh_fact_transactions f
  UNION ALL
  SELECT 'transaction_type_key', f.transaction_type_key,
         f.transaction_type_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_transaction_type d WHERE d.transaction_type_key = f.transaction_type_key)
  FROM wh_fact_transactions f
  UNION ALL
  SELECT 'location_key', f.location_key,
         f.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_location d WHERE d.location_key = f.location_key)
  FROM wh_fact_transactions f
  UNION ALL
  SELECT 'junk_key', f.junk_key,
         f.junk_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_junk d WHERE d.junk_key = f.junk_key)
  FROM wh_fact_transactions f
  UNION ALL
  SELECT 'date_key', CAST(f.date_key AS VARCHAR),
         f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cal WHERE cal.date_key = f.date_key)
  FROM wh_fact_transactions f
)
SELECT key_column, count(*) FILTER (WHERE k IS NULL) AS null_rows,
       count(*) FILTER (WHERE orphan) AS orphan_rows,
       count(DISTINCT k) FILTER (WHERE orphan) AS orphan_keys
FROM checks GROUP BY key_column
