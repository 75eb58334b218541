-- Latest revision of every (economy, series_id, observation_date).
SELECT economy, series_id, observation_date, value, realtime_start, realtime_end, _ingested_at
FROM revision_rows
WHERE observation_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY economy, series_id, observation_date ORDER BY _ingested_at DESC, pos DESC) = 1
