SELECT agency, business_title, salary_mid_annual,
       row_number() OVER (ORDER BY pay DESC, agency NULLS LAST)::INTEGER AS rank
FROM (
    SELECT * FROM {{paid}}
    QUALIFY row_number() OVER (PARTITION BY agency ORDER BY pay DESC, business_title NULLS LAST) = 1
)
