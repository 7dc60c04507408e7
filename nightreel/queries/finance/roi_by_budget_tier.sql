-- uses: films_financial
SELECT budget_tier, $roi_measures FROM films_financial GROUP BY budget_tier
