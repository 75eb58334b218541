-- The winning row of every landing: latest retrieved_at, then greatest fetch_id.
SELECT DISTINCT fetch_id, economy, series_id, ingested_at, retrieved_at, response, series_meta
FROM series_fetches
QUALIFY row_number() OVER (
    PARTITION BY economy, series_id, ingested_at ORDER BY retrieved_at DESC, fetch_id DESC) = 1
