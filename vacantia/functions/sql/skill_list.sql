list_filter(
    list_transform(regexp_split_to_array(lower($1), '[,;•·\n\r]'), lambda piece: trim(piece, ' ')),
    lambda piece: length(piece) BETWEEN 4 AND 60
)
