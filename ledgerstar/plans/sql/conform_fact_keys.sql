WITH members AS (
  SELECT 'location' AS dim, location_key AS key, [lower(regexp_replace(Location, '^\s+|\s+$', '', 'g'))] AS plain FROM wh_dim_location
  UNION ALL SELECT 'type', transaction_type_key, [lower(regexp_replace(TransactionType, '^\s+|\s+$', '', 'g'))] FROM wh_dim_transaction_type
  UNION ALL SELECT 'junk', junk_key, [lower(regexp_replace(Channel, '^\s+|\s+$', '', 'g')), lower(regexp_replace(MerchantID, '^\s+|\s+$', '', 'g'))] FROM wh_dim_junk
), used AS (
  SELECT 'location' AS dim, location_key AS key, count(*) AS n FROM wh_fact_transactions GROUP BY 2
  UNION ALL SELECT 'type', transaction_type_key, count(*) FROM wh_fact_transactions GROUP BY 2
  UNION ALL SELECT 'junk', junk_key, count(*) FROM wh_fact_transactions GROUP BY 2
), best AS (
  SELECT m.dim, m.key, first_value(m.key) OVER (PARTITION BY m.dim, m.plain ORDER BY coalesce(u.n, 0) DESC, m.key) AS chosen
  FROM members m LEFT JOIN used u ON u.dim = m.dim AND u.key = m.key
)
SELECT f.TransactionID, f.customer_key, coalesce(t.chosen, f.transaction_type_key) AS transaction_type_key, f.date_key,
       coalesce(l.chosen, f.location_key) AS location_key, coalesce(j.chosen, f.junk_key) AS junk_key,
       f.TransactionAmount, f.TransactionDuration, f.AccountBalance, f.LoginAttempts
FROM wh_fact_transactions f
LEFT JOIN best l ON l.dim = 'location' AND l.key = f.location_key
LEFT JOIN best t ON t.dim = 'type' AND t.key = f.transaction_type_key
LEFT JOIN best j ON j.dim = 'junk' AND j.key = f.junk_key
