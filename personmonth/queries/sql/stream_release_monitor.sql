SELECT
    to_timestamp(floor(epoch(released_at) / 604800) * 604800) AS window_start,
    count(DISTINCT row_id) AS n_rows,
    count(DISTINCT path) AS n_files,
    count(DISTINCT row_id) FILTER (a_mean.text IN ('*', '#')) AS n_withheld
FROM survey_rows
GROUP BY window_start
