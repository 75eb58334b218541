-- Staged rows within 24 months before 2026-12-07.
SELECT * FROM stage_observations
WHERE observation_date >= CAST(DATE '2026-12-07' - INTERVAL 24 MONTH AS DATE)
  AND observation_date <= DATE '2026-12-07'
