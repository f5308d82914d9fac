SELECT
    w.series_id[7:] AS worker_group,
    w.year,
    (w.mean_value + b.mean_value) / nullif(w.mean_value, 0) AS salary_to_total_compensation
FROM series_annual_means w
JOIN series_annual_means b ON b.year = w.year AND b.series_id = 'CMU203' || w.series_id[7:]
WHERE starts_with(w.series_id, 'CMU202') AND w.mean_value + b.mean_value IS NOT NULL
