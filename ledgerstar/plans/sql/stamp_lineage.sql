SELECT file_name, line_no, 'bank_transactions' AS source, '2026-05-07 00:00:00' AS ingested_at,
       printf('BANK-BATCH-%04d', CAST(floor((row_number() OVER (ORDER BY file_name, line_no) - 1) / 50) + 1 AS BIGINT)) AS batch_id
FROM extract_lines WHERE line_no <> 1
