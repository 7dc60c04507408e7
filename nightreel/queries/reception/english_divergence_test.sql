-- uses: reception_films
WITH samples AS (
    SELECT
        count(english) AS english_films,
        count(other) AS other_films,
        avg(english) AS english_avg_delta,
        avg(other) AS other_avg_delta,
        var_samp(english) / count(english) AS e,
        var_samp(other) / count(other) AS o
    FROM (
        SELECT
            if(original_language = 'en', critic_audience_delta, NULL) AS english,
            if(original_language NOT IN ('en', 'xx'), critic_audience_delta, NULL) AS other
        FROM reception_films
    )
)
SELECT
    * EXCLUDE (e, o),
    (other_avg_delta - english_avg_delta) / sqrt(nullif(e + o, 0)) AS t_value,
    nullif(e + o, 0) ** 2 / (e ** 2 / (english_films - 1) + o ** 2 / (other_films - 1)) AS degrees
FROM samples
