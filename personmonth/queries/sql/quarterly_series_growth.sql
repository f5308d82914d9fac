WITH quarters AS (
    SELECT series_id, year, period[3]::INTEGER AS quarter, avg(value) AS value
    FROM current_observations
    WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') AND value IS NOT NULL
    GROUP BY series_id, year, period
),
looking_back AS (
    SELECT q.*, p.value AS earlier, 4 * (q.year - p.year) + q.quarter - p.quarter AS age
    FROM quarters q JOIN quarters p USING (series_id)
    WHERE age BETWEEN 0 AND 4
)
SELECT
    series_id,
    year,
    quarter,
    max(value) AS value,
    max(value) / nullif(max(earlier) FILTER (age = 4), 0) AS yearly_ratio,
    CASE WHEN count(*) FILTER (age < 4) = 4 THEN avg(earlier) FILTER (age < 4) END AS trailing_mean
FROM looking_back
GROUP BY series_id, year, quarter
