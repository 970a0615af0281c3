WITH calendar AS {{nights}}, listed AS (
    SELECT *, night_no - 1 IS DISTINCT FROM
                  lag(night_no) OVER (PARTITION BY job_id, posting_type ORDER BY night) AS starts
    FROM (SELECT DISTINCT night, job_id, posting_type FROM {{nightly_listings}})
    JOIN calendar USING (night)
), spells AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY job_id, posting_type ORDER BY night) AS spell
    FROM listed
)
SELECT job_id, posting_type, spell::INTEGER AS spell_no, min(night) AS first_seen,
       max(night) AS last_seen, count(*)::INTEGER AS nights_listed,
       max(night) = (SELECT max(night) FROM calendar) AS still_listed
FROM spells
GROUP BY job_id, posting_type, spell
