WITH headers AS (
    SELECT file_id,
           count(problem) = 0 AND list_has_all(list(raw_name), [
               'Agency', 'Posting Type', '# Of Positions', 'Business Title', 'Civil Service Title',
               'Job Category', 'Salary Range From', 'Salary Range To', 'Salary Frequency',
               'Work Location', 'Minimum Qual Requirements', 'Posting Date'
           ]) AS usable
    FROM {{sanitize_headers}} GROUP BY file_id
), counts AS (
    SELECT file_id, count(*) FILTER (well_formed) - 1 AS good, count(*) FILTER (NOT well_formed) AS bad
    FROM {{csv_records}} GROUP BY file_id
), copies AS (
    SELECT file_id,
           first_value(file_id) OVER (PARTITION BY csv_text ORDER BY arrived_at, file_id) AS original
    FROM posting_files
)
SELECT file_id,
       CASE WHEN usable IS NULL THEN 'empty' WHEN original <> file_id THEN 'duplicate'
            WHEN usable THEN 'loaded' ELSE 'rejected' END AS status,
       CASE WHEN status = 'duplicate' THEN original END AS duplicate_of,
       CASE WHEN status = 'loaded' THEN good ELSE 0 END AS loaded_rows,
       CASE WHEN status = 'loaded' THEN bad ELSE 0 END AS quarantined_rows
FROM copies LEFT JOIN headers USING (file_id) LEFT JOIN counts USING (file_id)
