-- Per-economy episode summary.
SELECT economy, count(*) AS episodes, CAST(sum(CASE WHEN is_open THEN 1 ELSE 0 END) AS BIGINT) AS open_episodes,
       CAST(sum(months) AS BIGINT) AS defensive_months, avg(spx_change_pct) AS mean_change_pct,
       min(worst_drawdown_pct) AS worst_drawdown_pct
FROM stance_episodes GROUP BY economy
