trim(regexp_replace(replace($1, '#', 'num'), '[^A-Za-z0-9]+', '_', 'g'), '_')
