-- Clipped monitor rows copied into every display range they fall in.
WITH latest AS (SELECT economy, max(month) AS l FROM indicator_monitor GROUP BY economy),
clipped AS (
    SELECT m.economy, m.indicator, m.month, m.value, m.ref_lines, x.l
    FROM indicator_monitor AS m JOIN latest AS x ON x.economy = m.economy
    WHERE m.clip = 1 AND m.value IS NOT NULL
)
SELECT economy, 'all' AS range_key, indicator, month, value, ref_lines FROM clipped WHERE month >= DATE '1987-01-01'
UNION ALL
SELECT economy, 'since2000', indicator, month, value, ref_lines FROM clipped WHERE month >= DATE '2000-01-01'
UNION ALL
SELECT economy, 'last10y', indicator, month, value, ref_lines FROM clipped WHERE month > CAST(l - INTERVAL 120 MONTH AS DATE)
