-- Dates on which any derived-series input has a non-NULL value.
SELECT DISTINCT economy, observation_date FROM stage_observations
WHERE series_id IN ('CBASSETS_W', 'REVREPO_D', 'TGA_W', 'MONBASE_M', 'CUSTODY_W') AND value IS NOT NULL
