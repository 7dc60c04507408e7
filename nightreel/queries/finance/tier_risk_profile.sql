-- uses: films_financial
SELECT
    budget_tier,
    count(*) AS films,
    count(*) FILTER (roi < 0) AS losers,
    count(*) FILTER (roi > 1000) AS winners,
    100 * losers / films AS loser_pct,
    100 * winners / films AS winner_pct
FROM films_financial
GROUP BY budget_tier
