-- uses: reception_films, films_financial
WITH cases AS (
    FROM (VALUES ('roi'), ('revenue')) m(measure), (VALUES ('all'), ('adjusted')) p(population)
),
points AS (
    SELECT measure, population, critic_audience_delta AS x, if(measure = 'roi', roi, revenue) AS y
    FROM cases
    LEFT JOIN (FROM reception_films SEMI JOIN films_financial USING (id))
        ON population = 'all' OR roi <= 10000
),
ranks AS (
    SELECT
        measure,
        population,
        rank() OVER (PARTITION BY measure, population ORDER BY p.x)
            + (count(p.x) OVER (PARTITION BY measure, population, p.x) - 1) / 2 + 0 * p.x AS x,
        rank() OVER (PARTITION BY measure, population ORDER BY p.y)
            + (count(p.y) OVER (PARTITION BY measure, population, p.y) - 1) / 2 AS y
    FROM points p
)
SELECT
    measure,
    population,
    method,
    count(x) AS films,
    if(min(x) < max(x) AND min(y) < max(y), round(corr(x, y), 12), NULL) AS r,
    if(films > 2 AND abs(r) < 1, r * sqrt((films - 2) / (1 - r * r)), NULL) AS t_value
FROM (SELECT *, 'pearson' AS method FROM points UNION ALL SELECT *, 'spearman' FROM ranks)
GROUP BY measure, population, method
