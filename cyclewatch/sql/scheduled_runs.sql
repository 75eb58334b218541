-- Every series that was due in a run, with the outcome of its last attempt.
WITH tried AS (
    SELECT economy, ingested_at, series_id, count(DISTINCT fetch_id) AS attempts FROM series_fetches GROUP BY 1, 2, 3
),
active AS (
    SELECT DISTINCT economy, ingested_at, ingest FROM tried JOIN required_series USING (series_id)
),
outcomes AS (
    SELECT economy, ingested_at, series_id, r.fetch_id IS NULL AS landed,
           CASE WHEN r.fetch_id IS NULL THEN json_array_length(w.response, '$.observations') END AS observations
    FROM fetch_winners AS w LEFT JOIN (SELECT fetch_id FROM reject_bad_responses) AS r ON w.fetch_id = r.fetch_id
)
SELECT economy, ingested_at, series_id, ingest, coalesce(attempts, 0) AS attempts,
       CASE WHEN attempts IS NULL THEN 'missing' WHEN landed THEN 'landed' ELSE 'failed' END AS status, observations
FROM active
JOIN required_series USING (ingest)
LEFT JOIN tried USING (economy, ingested_at, series_id)
LEFT JOIN outcomes USING (economy, ingested_at, series_id)
