-- uses: roi_by_budget_tier, release_month_performance, genre_divergence
-- uses: genre_divergence_finance, top_critic_effect, distributor_tier_performance
-- uses: timeline_overlay, production_geography, divergence_by_language
-- uses: divergence_by_country
SELECT 'roi_by_budget_tier' AS output_name, count(*) AS row_count FROM roi_by_budget_tier
UNION ALL SELECT 'release_month_performance', count(*) FROM release_month_performance
UNION ALL SELECT 'genre_divergence', count(*) FROM genre_divergence
UNION ALL SELECT 'genre_divergence_finance', count(*) FROM genre_divergence_finance
UNION ALL SELECT 'top_critic_effect', count(*) FROM top_critic_effect
UNION ALL SELECT 'distributor_tier_performance', count(*) FROM distributor_tier_performance
UNION ALL SELECT 'timeline_overlay', count(*) FROM timeline_overlay
UNION ALL SELECT 'production_geography', count(*) FROM production_geography
UNION ALL SELECT 'divergence_by_language', count(*) FROM divergence_by_language
UNION ALL SELECT 'divergence_by_country', count(*) FROM divergence_by_country
