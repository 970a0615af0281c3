{{money $1}} * CASE WHEN lower(salary_frequency) LIKE '%hour%' THEN 2080
                    WHEN regexp_matches(lower(salary_frequency), 'day|daily') THEN 260
                    ELSE 1 END
