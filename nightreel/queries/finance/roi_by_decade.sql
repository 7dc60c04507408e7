-- uses: films_financial
SELECT *, row_number() OVER (ORDER BY avg_roi DESC, decade)::INT AS roi_rank
FROM (SELECT decade, $roi_measures FROM films_financial GROUP BY decade)
