-- Economies per label and month, with their share of the month's economies.
WITH long AS (
    SELECT economy, month, 'season' AS kind, season AS value FROM fct_regime
    UNION ALL SELECT economy, month, 'phase', phase FROM fct_regime
    UNION ALL SELECT economy, month, 'stance', stance FROM fct_regime
),
totals AS (SELECT month, count(DISTINCT economy) AS economies FROM fct_regime GROUP BY month)
SELECT l.month, l.kind, l.value, count(*) AS count, t.economies, count(*) / t.economies AS share
FROM long AS l JOIN totals AS t USING (month)
WHERE l.value IS NOT NULL
GROUP BY l.month, l.kind, l.value, t.economies
