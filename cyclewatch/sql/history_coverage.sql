-- Usable full and windowed landings per series, and the span of what they brought.
WITH usable AS (
    SELECT economy, series_id, list_contains([p.name FOR p IN request_params], 'observation_start') AS windowed
    FROM fetch_winners JOIN (SELECT DISTINCT fetch_id, request_params FROM series_fetches) AS asked USING (fetch_id)
    WHERE fetch_id NOT IN (SELECT fetch_id FROM reject_bad_responses)
),
landings AS (
    SELECT economy, series_id, count(*) FILTER (NOT windowed) AS full_landings, count(*) FILTER (windowed) AS window_landings
    FROM usable GROUP BY 1, 2
),
neighbours AS (
    SELECT economy, series_id, observation_date,
           observation_date - lag(observation_date) OVER (PARTITION BY economy, series_id ORDER BY observation_date) AS gap
    FROM stage_observations
),
spans AS (
    SELECT economy, series_id, count(*) AS observations, min(observation_date) AS first_observation, max(gap) AS longest_gap_days
    FROM neighbours GROUP BY 1, 2
)
SELECT economy, series_id, coalesce(full_landings, 0) AS full_landings, coalesce(window_landings, 0) AS window_landings,
       coalesce(observations, 0) AS observations, first_observation, longest_gap_days,
       observation_start AS published_start, coalesce(full_landings, 0) = 0 AS needs_full_fetch
FROM (SELECT DISTINCT economy, series_id FROM series_fetches) AS fetched
LEFT JOIN landings USING (economy, series_id)
LEFT JOIN spans USING (economy, series_id)
LEFT JOIN stage_series_metadata USING (economy, series_id)
