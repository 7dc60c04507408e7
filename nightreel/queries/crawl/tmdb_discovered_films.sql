-- uses: sightings
SELECT * EXCLUDE (sweep_year, fetched_at, place)
FROM sightings
WHERE sweep = 'year'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_no DESC, place DESC) = 1
UNION ALL
SELECT * EXCLUDE (sweep_year, fetched_at, place)
FROM sightings
WHERE sweep = 'broad' AND id NOT IN (SELECT id FROM sightings WHERE sweep = 'year')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_no, place) = 1
