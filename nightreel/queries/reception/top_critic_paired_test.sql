-- uses: reception_rows, rt_clean_reviews
SELECT
    count(gap) AS movies,
    avg(gap) AS mean_gap,
    stddev_samp(gap) AS sd_gap,
    mean_gap / (nullif(sd_gap, 0) / sqrt(movies)) AS t_value
FROM (
    SELECT
        avg(normalized_score) FILTER (is_top_critic)
            - avg(normalized_score) FILTER (NOT is_top_critic) AS gap
    FROM rt_clean_reviews
    SEMI JOIN reception_rows USING (rt_id)
    GROUP BY rt_id
)
