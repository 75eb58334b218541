-- Regime months inside an asserted range whose label differs (NULL differs).
SELECT e.economy, e.kind, e.value, e.start_month, e.end_month, r.month,
       CASE e.kind WHEN 'season' THEN r.season WHEN 'phase' THEN r.phase WHEN 'stance' THEN r.stance END AS actual_value
FROM regime_expectations AS e
JOIN fct_regime AS r ON r.economy = e.economy AND r.month BETWEEN e.start_month AND e.end_month
WHERE (CASE e.kind WHEN 'season' THEN r.season WHEN 'phase' THEN r.phase WHEN 'stance' THEN r.stance END)
      IS DISTINCT FROM e.value
