SELECT night, row_number() OVER (ORDER BY night) AS night_no,
       lag(night) OVER (ORDER BY night) AS night_before
FROM (SELECT DISTINCT {{day process_date}} AS night FROM posting_snapshots)
WHERE night IS NOT NULL
