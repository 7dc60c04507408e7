-- uses: reviews_text
WITH spellings AS (
    SELECT
        original_score,
        count(*) AS reviews,
        MAP {
            'A+': 100, 'A': 95, 'A-': 92, 'B+': 88, 'B': 85, 'B-': 82, 'C+': 78, 'C': 75, 'C-': 72,
            'D+': 68, 'D': 65, 'D-': 62, 'F': 30
        }[regexp_replace(original_score, '$padding', '', 'g')] AS grade,
        list_transform(
            string_split(original_score, '/'),
            lambda side: try_cast(regexp_extract(side, '$number', 1) AS DOUBLE)
        ) AS sides,
        try_cast(regexp_replace(original_score, '[^0-9.]', '', 'g') AS DOUBLE) AS plain
    FROM reviews_text
    WHERE original_score IS NOT NULL
    GROUP BY original_score
)
SELECT
    original_score,
    CASE WHEN grade IS NOT NULL THEN 'grade' WHEN len(sides) > 1 THEN 'fraction' ELSE 'plain' END
        AS score_form,
    CASE
        WHEN grade IS NOT NULL THEN grade
        WHEN len(sides) = 2 THEN round_even(round(1000 * sides[1] / nullif(sides[2], 0), 7), 0) / 10
        WHEN len(sides) = 1 AND plain <= 100 THEN plain
    END AS normalized_score,
    reviews
FROM spellings
