WITH shares AS (
    SELECT {{day process_date}} AS night, column_name, coalesce({{clean raw}}, '') AS value,
           count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY night, column_name) AS share
    FROM posting_snapshots UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (agency, posting_type, job_category, salary_frequency)
    )
    GROUP BY 1, 2, 3
), calendar AS {{nights}}, earlier AS (
    SELECT calendar.night, column_name, value, share AS share_before
    FROM shares JOIN calendar ON shares.night = night_before
)
SELECT night AS process_date, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(share) FILTER (value = ''), 0) AS missing_share,
       CASE WHEN night_before IS NOT NULL
            THEN sum(abs(coalesce(share, 0) - coalesce(share_before, 0))) / 2 END AS distance,
       CASE WHEN night_before IS NOT NULL
            THEN count(*) FILTER (share_before IS NULL AND value <> '') END AS new_values
FROM shares FULL JOIN earlier USING (night, column_name, value) JOIN calendar USING (night)
GROUP BY night, night_before, column_name
