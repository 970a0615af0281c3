WITH failed AS (SELECT unnest(string_split(reasons, ',')) AS reason FROM {{validate_postings}})
SELECT check_name, count(reason) AS failed_rows
FROM unnest(['missing_job_id', 'missing_agency', 'no_valid_pay', 'reversed_range',
             'unknown_frequency', 'bad_posting_date', 'closes_before_posted', 'bad_positions'])
     AS checks (check_name)
LEFT JOIN failed ON reason = check_name
GROUP BY check_name
