WITH kept AS (SELECT *, posting_type AS raw_type, agency AS raw_agency FROM postings)
SELECT job_id, raw_type AS posting_type, raw_agency AS agency,
       concat_ws(
           ',',
           CASE WHEN {{clean job_id}} IS NULL THEN 'missing_job_id' END,
           CASE WHEN checked.agency IS NULL THEN 'missing_agency' END,
           CASE WHEN pay IS NULL THEN 'no_valid_pay' END,
           CASE WHEN salary_range_from > salary_range_to THEN 'reversed_range' END,
           CASE WHEN regexp_matches(lower(salary_frequency), 'annual|hour|day|daily') IS NOT TRUE
                THEN 'unknown_frequency' END,
           CASE WHEN posting_date IS NULL THEN 'bad_posting_date' END,
           CASE WHEN post_until < posting_date THEN 'closes_before_posted' END,
           CASE WHEN num_positions IS NULL OR num_positions = 0 THEN 'bad_positions' END
       ) AS reasons
FROM {{prepared kept}} checked
WHERE reasons <> ''
