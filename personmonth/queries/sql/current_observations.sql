-- The observations of the newest answer for each series and year.
SELECT *
FROM series_observations
WHERE series_id IS NOT NULL AND year IS NOT NULL
QUALIFY rank() OVER (PARTITION BY series_id, year ORDER BY fetched_at DESC, response_id DESC) = 1
