WITH names AS (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_position,
           unnest(header) AS raw_name
    FROM {{csv_records}} WHERE record_no = 0
), renamed AS (
    SELECT *, {{safe_name raw_name}} AS safe_name,
           raw_name IN ('Job Description', 'Minimum Qual Requirements', 'Preferred Skills',
                        'Additional Information', 'To Apply', 'Recruitment Contact',
                        'Residency Requirement', 'Work Location 1', 'Division/Work Unit') AS dropped
    FROM names
)
SELECT *,
       CASE WHEN dropped THEN NULL
            WHEN safe_name = '' THEN 'empty'
            WHEN count(*) OVER (PARTITION BY file_id, dropped, lower(safe_name)) > 1 THEN 'clash'
       END AS problem
FROM renamed
