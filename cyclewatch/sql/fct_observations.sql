-- Observation fact: non-NULL staged values plus derived rows, with recession and display tags.
WITH rows_ AS (
    SELECT economy, series_id, observation_date, value FROM stage_observations WHERE value IS NOT NULL
    UNION ALL
    SELECT economy, series_id, observation_date, value FROM derive_series
),
recession AS (
    SELECT economy, observation_date AS month, value = 1 AS on_
    FROM stage_observations
    WHERE series_id = 'RECIND_M' AND value IS NOT NULL AND day(observation_date) = 1
)
SELECT r.economy, r.series_id, r.observation_date, r.value,
       coalesce(x.on_, false) AS is_recession, r.observation_date >= DATE '2003-01-01' AS in_display_window
FROM rows_ AS r
LEFT JOIN recession AS x
  ON x.economy = r.economy AND x.month = CAST(date_trunc('month', r.observation_date) AS DATE)
