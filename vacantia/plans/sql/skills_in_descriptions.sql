WITH known AS (
    SELECT skill, count(*) AS listed_count FROM {{listed_skills postings}}
    GROUP BY skill HAVING count(*) >= 5
), texts AS MATERIALIZED (
    SELECT lower(job_description) AS prose, {{skill_list preferred_skills}} AS listed FROM postings
), containing AS MATERIALIZED (
    SELECT skill, prose, list_contains(listed, skill) AS is_listed
    FROM texts JOIN known ON contains(prose, skill)
), mentions AS (
    SELECT * FROM containing
    WHERE regexp_matches(prose, '(^|[^a-z0-9])' || regexp_escape(skill) || '($|[^a-z0-9])')
)
SELECT skill, listed_count, count(prose) AS mentioned_count,
       count(prose) FILTER (is_listed IS NOT TRUE) AS unlisted_count
FROM known LEFT JOIN mentions USING (skill)
GROUP BY skill, listed_count
