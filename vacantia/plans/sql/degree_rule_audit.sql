SELECT reviewed_level, rule_level, count(*) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY reviewed_level) AS share_of_reviewed,
       count(*) / sum(count(*)) OVER (PARTITION BY rule_level) AS share_of_rule
FROM (SELECT *, {{degree minimum_qual_requirements}} AS rule_level FROM degree_reviews)
WHERE reviewed_level IN ('High School', 'Associate', 'Bachelor', 'Master', 'PhD', 'Unspecified')
GROUP BY reviewed_level, rule_level
