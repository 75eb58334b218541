-- Versions of an observation whose value differs from the previous landing's.
WITH versions AS (
    SELECT economy, series_id, observation_date, _ingested_at, value FROM revision_rows
    QUALIFY row_number() OVER (PARTITION BY economy, series_id, observation_date, _ingested_at ORDER BY pos DESC) = 1
),
ordered AS (
    SELECT *, lag(_ingested_at) OVER w AS previous_ingested_at, lag(value) OVER w AS previous_value
    FROM versions
    WINDOW w AS (PARTITION BY economy, series_id, observation_date ORDER BY _ingested_at)
)
SELECT economy, series_id, observation_date, _ingested_at AS ingested_at, value, previous_ingested_at, previous_value
FROM ordered
WHERE previous_ingested_at IS NOT NULL AND value IS DISTINCT FROM previous_value
