-- Targets not yet landed on 2026-12-07.
SELECT DISTINCT economy, series_id FROM series_fetches
EXCEPT
SELECT DISTINCT economy, series_id FROM series_fetches WHERE ingested_at = DATE '2026-12-07'
