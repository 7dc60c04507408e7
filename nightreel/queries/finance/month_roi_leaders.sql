-- uses: films_financial
SELECT
    release_month,
    row_number() OVER (PARTITION BY release_month ORDER BY roi DESC, id)::INT AS place,
    id,
    title,
    roi,
    avg(roi) OVER whole AS group_avg_roi,
    (sum(roi) OVER whole - roi) / nullif(count(*) OVER whole - 1, 0) AS avg_roi_without
FROM films_financial
WHERE release_month IS NOT NULL
WINDOW whole AS (PARTITION BY release_month)
QUALIFY place <= 5
