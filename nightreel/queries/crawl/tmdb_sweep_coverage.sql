-- uses: sightings
SELECT
    p.sweep,
    p.sweep_year,
    count(DISTINCT p.fetch_no) AS pages,
    count(DISTINCT p.fetch_no) - count(DISTINCT u.fetch_no) AS unusable_pages,
    count(s.id) AS sightings,
    count(DISTINCT s.id) AS films,
    count(DISTINCT s.id) FILTER (s.id NOT IN (SELECT id FROM tmdb_films)) AS new_films,
    max((page ->> 'total_results')::INT) AS reported_total
FROM tmdb_pages p
LEFT JOIN usable_pages u ON u.fetch_no = p.fetch_no
LEFT JOIN sightings s ON s.fetch_no = p.fetch_no
GROUP BY p.sweep, p.sweep_year
