({{yearly salary_range_from}} + {{yearly salary_range_to}}) / 2
