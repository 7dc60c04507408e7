-- uses: films_financial
SELECT
    if(roi < 0, 'loser', 'winner') AS cohort,
    count(*) AS films,
    avg(vote_average) AS avg_rating,
    avg(vote_count) AS avg_vote_count,
    avg(runtime) AS avg_runtime
FROM films_financial
WHERE budget < 1000000 AND (roi < 0 OR roi > 1000)
GROUP BY cohort
