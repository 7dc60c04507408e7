-- uses: films_financial
SELECT
    coalesce(f.decade, 'all') AS decade,
    coalesce(f.budget_tier, 'all') AS budget_tier,
    coalesce(month_label, 'all') AS release_month,
    $roi_measures,
    sum(budget)::BIGINT AS total_budget,
    sum(revenue)::BIGINT AS total_revenue
FROM (SELECT *, coalesce(strftime(day, '%m'), 'unknown') AS month_label FROM films_financial) f
GROUP BY CUBE (f.decade, f.budget_tier, month_label)
HAVING count(*) > 0
