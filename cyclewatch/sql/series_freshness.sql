-- Last landing, landing days, rejected fetches and last non-NULL observation per series.
SELECT f.economy, f.series_id, f.last_landing, f.landings, coalesce(r.rejected, 0) AS rejected, o.last_observation
FROM (
    SELECT economy, series_id, max(ingested_at) AS last_landing, count(DISTINCT ingested_at) AS landings
    FROM series_fetches GROUP BY 1, 2
) AS f
LEFT JOIN (
    SELECT economy, series_id, count(DISTINCT fetch_id) AS rejected FROM reject_bad_responses GROUP BY 1, 2
) AS r USING (economy, series_id)
LEFT JOIN (
    SELECT economy, series_id, max(observation_date) AS last_observation
    FROM stage_observations WHERE value IS NOT NULL GROUP BY 1, 2
) AS o USING (economy, series_id)
