-- uses: reception_rows
SELECT 'language' AS breakdown, coalesce(original_language, 'unknown') AS origin, $score_measures
FROM reception_rows
GROUP BY origin
UNION ALL
SELECT
    'english_split',
    CASE
        WHEN original_language = 'en' THEN 'english'
        WHEN original_language <> 'xx' THEN 'non_english'
        ELSE 'unknown'
    END AS origin,
    $score_measures
FROM reception_rows
GROUP BY origin
