-- uses: genre_tokens
SELECT
    source,
    record_key,
    concat(
        '[',
        string_agg('{''id'': ' || genre_code || ', ''name'': ''' || genre_name || '''}', ', ' ORDER BY place),
        ']'
    ) AS genre_ids,
    coalesce(string_agg(genre_code, '|' ORDER BY place), '') AS code_list,
    coalesce(bool_or(genre_code = '27'), false) AS is_horror
FROM genre_tokens
GROUP BY source, record_key
