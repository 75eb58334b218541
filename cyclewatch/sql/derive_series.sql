-- Derived liquidity series where all inputs are known.
SELECT economy, 'NETLIQ' AS series_id, observation_date, CBASSETS_W - REVREPO_D - TGA_W AS value
FROM asof_align WHERE CBASSETS_W IS NOT NULL AND REVREPO_D IS NOT NULL AND TGA_W IS NOT NULL
UNION ALL
SELECT economy, 'GLOBALUSD', observation_date, MONBASE_M + CUSTODY_W
FROM asof_align WHERE MONBASE_M IS NOT NULL AND CUSTODY_W IS NOT NULL
