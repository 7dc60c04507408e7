-- uses: films_financial
SELECT
    row_number() OVER (ORDER BY roi DESC, id)::INT AS place,
    id, title, release_date, budget, revenue, roi, decade, budget_tier
FROM films_financial
WHERE roi > 10000
