-- uses: tmdb_discovered_films
SELECT
    id, title, release_date, popularity, vote_count, sweep, sightings, first_seen, last_seen,
    id NOT IN (SELECT id FROM tmdb_films) AS is_new
FROM tmdb_discovered_films
JOIN (
    SELECT id, count(*) AS sightings, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM sightings
    GROUP BY id
) USING (id)
