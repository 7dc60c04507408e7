-- Scores the rows of title_pairs by the textbook table of common subsequence lengths, a row at a
-- time. Pairs with too few letters in common for a score of 75 are skipped.
WITH letters AS (
    SELECT
        *,
        string_split(trim(array_to_string(
            list_sort(regexp_split_to_array(left_title, '$space+')), ' '
        ), ' '), '') AS a,
        string_split(trim(array_to_string(
            list_sort(regexp_split_to_array(right_title, '$space+')), ' '
        ), ' '), '') AS b
    FROM title_pairs
),
plausible AS MATERIALIZED (
    SELECT *
    FROM letters
    WHERE a <> [''] AND b <> [''] AND CASE
        WHEN 200 * least(len(a), len(b)) >= 75 * (len(a) + len(b))
        THEN 200 * list_sum(list_transform(list_distinct(a), lambda letter: least(
            len(list_filter(a, lambda x: x = letter)), len(list_filter(b, lambda y: y = letter))
        ))) >= 75 * (len(a) + len(b))
    END
),
lengths AS (
    WITH RECURSIVE steps AS (
        SELECT DISTINCT a, b, 0 AS i, list_transform(b, lambda letter: 0) AS cells FROM plausible
        UNION ALL
        SELECT a, b, i + 1, list_transform(reached, lambda cell, j: list_max(reached[:j]))
        FROM (
            SELECT
                *,
                list_transform(
                    b, lambda letter, j: if(letter = a[i + 1], coalesce(cells[j - 1], 0) + 1, cells[j])
                ) AS reached
            FROM steps
            WHERE i < len(a)
        )
    )
    SELECT a, b, cells[-1] AS common FROM steps WHERE i = len(a)
)
SELECT *, 200 * common / (len(a) + len(b)) AS score FROM plausible JOIN lengths USING (a, b)
