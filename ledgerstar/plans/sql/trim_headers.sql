SELECT file_name, CAST(pos AS INTEGER) AS position, raw_name,
       regexp_replace(raw_name, '^\s+|\s+$', '', 'g') AS name
FROM (SELECT file_name, unnest(string_split(line, ',')) AS raw_name,
             generate_subscripts(string_split(line, ','), 1) AS pos
      FROM extract_lines WHERE line_no = 1)
