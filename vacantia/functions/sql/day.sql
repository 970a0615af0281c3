CASE WHEN NOT regexp_matches($1, '^ *0000')
     THEN try_cast(regexp_extract($1, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END
