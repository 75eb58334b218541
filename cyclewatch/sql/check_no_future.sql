-- Staged series whose last date is after 2026-12-07.
SELECT economy, series_id, max(observation_date) AS last_date FROM stage_observations
GROUP BY economy, series_id HAVING max(observation_date) > DATE '2026-12-07'
