-- uses: films_financial, distinct_genres
SELECT
    genre_name,
    row_number() OVER (PARTITION BY genre_name ORDER BY roi DESC, id)::INT AS place,
    id,
    title,
    roi,
    avg(roi) OVER whole AS group_avg_roi,
    (sum(roi) OVER whole - roi) / nullif(count(*) OVER whole - 1, 0) AS avg_roi_without
FROM films_financial
JOIN distinct_genres USING (id)
WINDOW whole AS (PARTITION BY genre_name)
QUALIFY place <= 5
