CASE WHEN regexp_matches(lower($1), 'phd|ph\.d|doctorate|doctoral') THEN 'PhD'
     WHEN regexp_matches(lower($1), 'master[''\\]?s|m\.b\.a|m\.s\.|graduate degree') THEN 'Master'
     WHEN regexp_matches(lower($1), 'baccalaureate|bachelor|four[^\r\n]?year college|college degree')
         THEN 'Bachelor'
     WHEN regexp_matches(lower($1), 'associate|60 semester credit') THEN 'Associate'
     WHEN regexp_matches(lower($1), 'high school|hs\.|h\.s\.|ged|equivalent') THEN 'High School'
     ELSE 'Unspecified' END
