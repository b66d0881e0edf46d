SELECT file_name, line_no,
       CAST(floor((row_number() OVER (ORDER BY file_name, line_no) - 1) / 50) + 1 AS BIGINT) AS batch_no
FROM extract_lines WHERE line_no <> 1
