list_filter(
    [try_cast(regexp_extract(
        replace(replace($1, '$', ''), ',', ''),
        '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1
    ) AS DOUBLE)],
    lambda amount: isfinite(amount)
)[1]
