SELECT column_name, missing_count / greatest(row_count, 1) AS missing_share, dropped,
       CASE WHEN NOT dropped
            THEN row_number() OVER (PARTITION BY dropped ORDER BY column_position)::INTEGER
       END AS output_position
FROM (SELECT *, 10 * missing_count > 3 * row_count AS dropped FROM {{profile_report}})
