-- Every pair of a date and a series in long form, each with the last value up to that date; the series become columns at the end.
SELECT pairs.economy, pairs.observation_date,
       max(seen.value) FILTER (pairs.series_id = 'CBASSETS_W') AS CBASSETS_W,
       max(seen.value) FILTER (pairs.series_id = 'REVREPO_D') AS REVREPO_D,
       max(seen.value) FILTER (pairs.series_id = 'TGA_W') AS TGA_W,
       max(seen.value) FILTER (pairs.series_id = 'MONBASE_M') AS MONBASE_M,
       max(seen.value) FILTER (pairs.series_id = 'CUSTODY_W') AS CUSTODY_W
FROM (
    SELECT DISTINCT economy, observation_date, unnest(['CBASSETS_W', 'REVREPO_D', 'TGA_W', 'MONBASE_M', 'CUSTODY_W']) AS series_id
    FROM stage_observations
    WHERE value IS NOT NULL AND series_id IN ('CBASSETS_W', 'REVREPO_D', 'TGA_W', 'MONBASE_M', 'CUSTODY_W')
) AS pairs
ASOF LEFT JOIN (SELECT * FROM stage_observations WHERE value IS NOT NULL) AS seen
    ON seen.economy = pairs.economy AND seen.series_id = pairs.series_id AND seen.observation_date <= pairs.observation_date
GROUP BY pairs.economy, pairs.observation_date
