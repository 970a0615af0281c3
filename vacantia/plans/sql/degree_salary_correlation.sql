WITH scored AS (
    SELECT unnest([job_category, NULL]) AS scope, pay,
           list_position(['High School', 'Associate', 'Bachelor', 'Master', 'PhD'], degree_level) AS score
    FROM {{paid}} WHERE degree_level <> 'Unspecified'
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY scope ORDER BY score)
               + (count(*) OVER (PARTITION BY scope, score) - 1) / 2 AS score_rank,
           rank() OVER (PARTITION BY scope ORDER BY pay)
               + (count(*) OVER (PARTITION BY scope, pay) - 1) / 2 AS pay_rank
    FROM scored
), measured AS (
    SELECT scope, count(*) AS n, min(score) < max(score) AND min(pay) < max(pay) AS varies,
           corr(score, pay) AS linear, corr(score_rank, pay_rank) AS by_rank
    FROM ranked GROUP BY scope
)
SELECT scope AS job_category, n AS posting_count,
       CASE WHEN varies THEN if(abs(linear) < 1e-9, 0, linear) END AS pearson,
       CASE WHEN varies THEN if(abs(by_rank) < 1e-9, 0, by_rank) END AS spearman
FROM measured
