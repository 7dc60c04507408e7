-- uses: films_financial
SELECT decade, budget_tier, $roi_measures FROM films_financial GROUP BY decade, budget_tier
