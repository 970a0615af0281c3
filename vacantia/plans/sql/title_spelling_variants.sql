WITH titles AS (
    SELECT lower(business_title) AS title, count(*) AS n
    FROM {{prepared postings}} WHERE business_title IS NOT NULL GROUP BY 1
), shortened AS (
    SELECT title, n, place, left(title, place - 1) || substr(title, place + 1) AS rest
    FROM (SELECT *, unnest(range(1, length(title) + 1)) AS place FROM titles)
), neighbours AS (
    SELECT a.title, b.title AS suggested_title, a.n AS title_count, b.n AS suggested_count
    FROM shortened a JOIN shortened b USING (place, rest)
    UNION ALL
    SELECT a.title, b.title, a.n, b.n FROM shortened a JOIN titles b ON a.rest = b.title
    UNION ALL
    SELECT a.title, b.title, a.n, b.n FROM titles a JOIN shortened b ON a.title = b.rest
)
SELECT * FROM neighbours
WHERE suggested_count > title_count
QUALIFY row_number() OVER (PARTITION BY title ORDER BY suggested_count DESC, suggested_title) = 1
