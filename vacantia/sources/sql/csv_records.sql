WITH split AS (
    SELECT file_id,
           list_filter(
               regexp_extract_all(
                   regexp_replace(csv_text, '^\x{FEFF}', ''),
                   '("([^"]|"")*"?)?[^,\r\n]*(,("([^"]|"")*"?)?[^,\r\n]*)*'
               ),
               lambda line: line <> ''
           ) AS lines
    FROM posting_files
), numbered AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no FROM split
), parsed AS (
    SELECT file_id, record_no::INTEGER AS record_no,
           list_transform(
               regexp_extract_all(',' || line, ',(("([^"]|"")*"?)?[^,\r\n]*)', 1),
               lambda field: CASE
                   WHEN field LIKE '"%'
                   THEN replace(regexp_extract(field, '^"(([^"]|"")*)', 1), '""', '"')
                        || regexp_replace(field, '^"([^"]|"")*"?', '')
                   ELSE field END
           ) AS fields
    FROM numbered
)
SELECT parsed.*, head.fields AS header, len(parsed.fields) = len(head.fields) AS well_formed
FROM parsed JOIN parsed head ON head.file_id = parsed.file_id AND head.record_no = 0
