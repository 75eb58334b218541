-- Latest usable close per (economy, series_id, trading day), written with six decimals and read back.
SELECT economy, series_id, observation_date,
       CAST(printf('%.6f', close) AS DOUBLE) AS value, downloaded_at AS _ingested_at
FROM (
    SELECT economy, series_id, CAST(ts AS DATE) AS observation_date, close, downloaded_at, ts
    FROM price_bars
    WHERE close IS NOT NULL AND NOT isnan(close)
) AS usable
QUALIFY row_number() OVER (
    PARTITION BY economy, series_id, observation_date ORDER BY downloaded_at DESC, ts DESC) = 1
