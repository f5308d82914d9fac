SELECT
    series_id,
    year,
    count(*) AS n_observations,
    CASE WHEN count(value) = count(*) THEN avg(value) END AS mean_value
FROM current_observations
GROUP BY series_id, year
