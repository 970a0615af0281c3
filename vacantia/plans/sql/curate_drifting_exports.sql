WITH cells AS (
    SELECT file_id, record_no, unnest(header) AS name, unnest(fields) AS field
    FROM {{csv_records}}
    WHERE record_no > 0 AND well_formed
      AND file_id IN (SELECT file_id FROM {{ingest_export_files}} WHERE status = 'loaded')
), records AS (
    SELECT file_id, record_no,
           max(value) FILTER (name = 'Job ID') AS job_id,
           max(value) FILTER (name = 'Agency') AS agency,
           max(value) FILTER (name = 'Job Category') AS job_category,
           max(value) FILTER (name = 'Salary Range From') AS salary_range_from,
           max(value) FILTER (name = 'Salary Range To') AS salary_range_to,
           max(value) FILTER (name = 'Salary Frequency') AS salary_frequency,
           max(value) FILTER (name = 'Minimum Qual Requirements') AS qualifications,
           max(value) FILTER (name = 'Posting Date') AS posting_date,
           max(value) FILTER (name = 'Post Until') AS post_until,
           max(value) FILTER (name = 'Full-Time/Part-Time indicator') AS schedule,
           string_agg({{safe_name name}} || '=' || value, '|' ORDER BY {{safe_name name}}) FILTER (
               name NOT IN (
                   'Job ID', 'Agency', 'Posting Type', '# Of Positions', 'Business Title',
                   'Civil Service Title', 'Title Code', 'Job Category',
                   'Full-Time/Part-Time indicator', 'Salary Range From', 'Salary Range To',
                   'Salary Frequency', 'Work Location', 'Division/Work Unit', 'Job Description',
                   'Minimum Qual Requirements', 'Preferred Skills', 'Additional Information',
                   'To Apply', 'Hours/Shift', 'Work Location 1', 'Recruitment Contact',
                   'Residency Requirement', 'Posting Date', 'Post Until', 'Posting Updated',
                   'Process Date'
               )
           ) AS extra_columns
    FROM (SELECT *, nullif(field, '') AS value FROM cells)
    GROUP BY file_id, record_no
)
SELECT file_id, record_no, job_id, {{clean agency}} AS agency,
       coalesce({{clean job_category}}, 'Unspecified') AS job_category,
       {{annual_pay}} AS salary_mid_annual, {{degree qualifications}} AS degree_level,
       {{day posting_date}} AS posting_date, {{day post_until}} AS post_until,
       {{full_time schedule}} AS is_full_time, extra_columns
FROM records
