-- uses: subgenre_cycles, dated_events
SELECT decade, genre_name, event_id, event_name, films, share_pct, lift
FROM subgenre_cycles
LEFT JOIN dated_events
    ON start_year <= left(decade, 4)::INT + 9 AND last_year >= left(decade, 4)::INT
