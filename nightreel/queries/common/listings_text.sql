SELECT
    line_no,
    CASE WHEN COLUMNS(* EXCLUDE line_no) NOT IN ($null_tokens) THEN COLUMNS(* EXCLUDE line_no) END
FROM rt_movie_listings
