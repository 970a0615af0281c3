WITH spellings AS (
    SELECT column_name, value, count(*) AS n,
           CASE WHEN {{clean value}} IS NULL THEN 'missing'
                WHEN CASE WHEN column_name LIKE 'salary%' THEN {{money value}} IS NULL
                          WHEN column_name LIKE 'num%' THEN {{digits value}} IS NULL
                          WHEN column_name LIKE 'full%' THEN {{full_time value}} IS NULL
                          ELSE {{day value}} IS NULL END THEN 'lost'
                ELSE 'parsed' END AS outcome
    FROM {{raw_values}}
    GROUP BY column_name, value
)
SELECT column_name,
       coalesce(sum(n) FILTER (outcome = 'missing'), 0)::BIGINT AS missing_count,
       coalesce(sum(n) FILTER (outcome = 'parsed'), 0)::BIGINT AS parsed_count,
       coalesce(sum(n) FILTER (outcome = 'lost'), 0)::BIGINT AS lost_count,
       first(value ORDER BY n DESC, value) FILTER (outcome = 'lost') AS top_lost_value,
       coalesce(max(n) FILTER (outcome = 'lost'), 0) AS top_lost_count
FROM unnest(['salary_range_from', 'salary_range_to', 'posting_date', 'post_until', 'posting_updated',
             'process_date', 'num_of_positions', 'full_time_part_time_indicator'])
     AS audited (column_name)
LEFT JOIN spellings USING (column_name)
GROUP BY column_name
