WITH described AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS column_position,
           count(*) OVER ()::INTEGER AS column_count
    FROM (DESCRIBE postings)
), figures AS (
    SELECT column_name, count(*) FILTER ({{clean value}} IS NULL) AS missing,
           count(DISTINCT [value]) AS spellings
    FROM {{raw_values}}
    GROUP BY column_name
)
SELECT column_name, column_position, 'string' AS data_type,
       (SELECT count(*) FROM postings) AS row_count, column_count,
       coalesce(missing, 0) AS missing_count,
       CASE WHEN column_name IN ('posting_type', 'salary_frequency', 'full_time_part_time_indicator',
                                 'job_category')
            THEN coalesce(spellings, 0) END AS distinct_count
FROM described LEFT JOIN figures USING (column_name)
