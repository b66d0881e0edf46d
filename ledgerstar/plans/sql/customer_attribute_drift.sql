WITH seen AS (
  SELECT AccountID, coalesce(CustomerAge, 0) AS seen_age, coalesce(CustomerOccupation, 'Unknown') AS seen_occupation, count(*) AS rows
  FROM bronze_txn WHERE AccountID IS NOT NULL GROUP BY 1, 2, 3
)
SELECT s.AccountID, d.CustomerAge AS stored_age, d.CustomerOccupation AS stored_occupation,
       s.seen_age, s.seen_occupation, s.rows
FROM (SELECT * FROM wh_dim_customer WHERE AccountID IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY AccountID ORDER BY customer_key NULLS LAST, CustomerAge NULLS LAST, CustomerOccupation NULLS LAST) = 1) d JOIN seen s ON s.AccountID = d.AccountID
WHERE s.seen_age IS DISTINCT FROM d.CustomerAge OR s.seen_occupation IS DISTINCT FROM d.CustomerOccupation
