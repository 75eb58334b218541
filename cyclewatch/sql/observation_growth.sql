-- Changes on the observation before and on the latest one a year earlier; the first value since 2003 is 100.
WITH bases AS (
    SELECT economy, series_id, arg_min(value, observation_date) AS base
    FROM fct_observations WHERE observation_date >= DATE '2003-01-01' GROUP BY 1, 2
)
SELECT o.economy, o.series_id, o.observation_date, o.value,
       (o.value / nullif(y.value, 0) - 1) * 100 AS value_yoy_pct,
       (o.value / nullif(p.value, 0) - 1) * 100 AS value_mom_pct,
       o.value / nullif(b.base, 0) * 100 AS value_indexed
FROM fct_observations AS o
ASOF LEFT JOIN fct_observations AS y
    ON o.economy = y.economy AND o.series_id = y.series_id
    AND CAST(o.observation_date - INTERVAL 12 MONTH AS DATE) >= y.observation_date
ASOF LEFT JOIN fct_observations AS p
    ON o.economy = p.economy AND o.series_id = p.series_id AND o.observation_date > p.observation_date
LEFT JOIN bases AS b ON o.economy = b.economy AND o.series_id = b.series_id
