SELECT event_id, event_name, start_year, coalesce(end_year, 2147483647) AS last_year
FROM cultural_timeline
WHERE start_year <= last_year
