SELECT 'landing_lines' AS table_name, count(*) AS rows FROM landing_lines
UNION ALL SELECT 'bronze_txn' AS table_name, count(*) AS rows FROM bronze_txn
UNION ALL SELECT 'extract_lines' AS table_name, count(*) AS rows FROM extract_lines
UNION ALL SELECT 'wh_fact_transactions' AS table_name, count(*) AS rows FROM wh_fact_transactions
UNION ALL SELECT 'wh_dim_customer' AS table_name, count(*) AS rows FROM wh_dim_customer
UNION ALL SELECT 'wh_dim_location' AS table_name, count(*) AS rows FROM wh_dim_location
UNION ALL SELECT 'wh_dim_transaction_type' AS table_name, count(*) AS rows FROM wh_dim_transaction_type
UNION ALL SELECT 'wh_dim_junk' AS table_name, count(*) AS rows FROM wh_dim_junk
UNION ALL SELECT 'consumed_batches' AS table_name, count(*) AS rows FROM consumed_batches
UNION ALL SELECT 'scheduled_runs' AS table_name, count(*) AS rows FROM scheduled_runs
