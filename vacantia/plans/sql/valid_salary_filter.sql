SELECT job_id, salary_mid_annual FROM {{paid}}
