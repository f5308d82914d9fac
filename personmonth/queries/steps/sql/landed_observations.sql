SELECT * FROM series_observations
