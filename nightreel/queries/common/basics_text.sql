SELECT CASE WHEN COLUMNS(*) NOT IN ($null_tokens, '\N') THEN COLUMNS(*) END FROM imdb_title_basics
