-- uses: roi_by_budget_tier
SELECT * FROM roi_by_budget_tier
