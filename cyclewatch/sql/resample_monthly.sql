-- Monthly mean, month-end value and count of non-NULL values per series.
SELECT economy, series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
       avg(value) AS mean_value, arg_max(value, observation_date) AS last_value, count(value) AS n
FROM stage_observations WHERE value IS NOT NULL
GROUP BY 1, 2, 3
