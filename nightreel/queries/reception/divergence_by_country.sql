-- uses: reception_rows
SELECT country, $score_measures
FROM reception_rows
JOIN (SELECT id, unnest(if(len(countries) > 0, countries, ['unknown'])) AS country FROM films_clean)
    USING (id)
GROUP BY country
