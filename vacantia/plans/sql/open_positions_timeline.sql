WITH periods AS (
    SELECT agency, posting_date, post_until, num_positions FROM {{prepared postings}}
    WHERE posting_date IS NOT NULL AND (post_until IS NULL OR post_until >= posting_date)
), dates AS (
    SELECT agency, posting_date AS on_date FROM periods UNION SELECT agency, post_until FROM periods
)
SELECT dates.agency, on_date, count(*) AS open_postings,
       coalesce(sum(num_positions), 0)::BIGINT AS open_positions
FROM dates
JOIN periods ON periods.agency IS NOT DISTINCT FROM dates.agency
            AND on_date BETWEEN posting_date AND coalesce(post_until, DATE 'infinity')
GROUP BY dates.agency, on_date
