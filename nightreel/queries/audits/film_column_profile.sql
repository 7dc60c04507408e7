-- uses: films_clean
WITH fields AS (
    SELECT column_name, column_type <> 'VARCHAR' AS is_number
    FROM (DESCRIBE tmdb_films)
    WHERE column_name <> 'line_no'
),
cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM films_raw SEMI JOIN films_clean USING (id))
    UNPIVOT INCLUDE NULLS (cell FOR cell_column IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(cell_column) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    count(*) FILTER (
        column_name IN ('budget', 'revenue', 'runtime') AND try_cast(cell AS DOUBLE) = 0
        OR column_name IN ('original_language', 'spoken_languages') AND cell = 'xx'
    ) AS placeholders,
    min(try_cast(cell AS DOUBLE)) FILTER (is_number) AS min_number,
    max(try_cast(cell AS DOUBLE)) FILTER (is_number) AS max_number,
    min(cell) FILTER (NOT is_number) AS min_text,
    max(cell) FILTER (NOT is_number) AS max_text,
    min(length(cell)::INT) FILTER (NOT is_number) AS min_length,
    max(length(cell)::INT) FILTER (NOT is_number) AS max_length
FROM fields
LEFT JOIN cells ON cell_column = column_name
GROUP BY column_name
