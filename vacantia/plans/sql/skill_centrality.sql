WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT skill, target, pair_count / sum(pair_count) OVER (PARTITION BY skill) AS share
    FROM (
        SELECT unnest([skill_a, skill_b]) AS skill, unnest([skill_b, skill_a]) AS target, pair_count
        FROM {{skill_pairs}}
    )
), scores (step, skill, neighbour_count, even, score) AS (
    SELECT 0, skill, count(*), 1 / count(*) OVER (), 1 / count(*) OVER () FROM arcs GROUP BY skill
    UNION ALL
    SELECT step + 1, target, count(*), even, 0.15 * even + 0.85 * sum(score * share)
    FROM scores JOIN arcs USING (skill)
    WHERE step < 20
    GROUP BY step, target, even
)
SELECT skill, neighbour_count, score FROM scores WHERE step = 20
