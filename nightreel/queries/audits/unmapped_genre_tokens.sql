-- uses: genre_tokens, genre_text_mapping
SELECT
    source,
    token,
    count(*) AS occurrences,
    count(DISTINCT record_key) AS records,
    count(DISTINCT record_key) FILTER (is_horror) AS horror_records
FROM genre_tokens
JOIN genre_text_mapping USING (source, record_key)
WHERE genre_code IS NULL AND token <> ''
GROUP BY source, token
