-- All vintages of every landed observation.
SELECT economy, series_id, observation_date, value, realtime_start, realtime_end, _ingested_at
FROM revision_rows
