WITH dated AS (
    SELECT posting_date, preferred_skills, days_since_posted <= 730 AS recent
    FROM {{prepared postings}} WHERE posting_date IS NOT NULL
)
SELECT skill, count(*) FILTER (recent) AS recent_count, count(*) FILTER (NOT recent) AS earlier_count,
       (recent_count / (SELECT count(*) FROM dated WHERE recent))
           / (nullif(earlier_count, 0) / (SELECT count(*) FROM dated WHERE NOT recent)) AS share_ratio,
       min(posting_date) AS first_seen
FROM {{listed_skills dated}}
GROUP BY skill
HAVING count(*) >= 5
