-- Maximal runs of equal non-NULL labels per kind (gaps and islands).
WITH long AS (
    SELECT economy, month, 'season' AS kind, season AS value FROM fct_regime
    UNION ALL SELECT economy, month, 'phase', phase FROM fct_regime
    UNION ALL SELECT economy, month, 'stance', stance FROM fct_regime
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY economy, kind ORDER BY month)
              - row_number() OVER (PARTITION BY economy, kind, value ORDER BY month) AS grp
    FROM long
)
SELECT economy, kind, value, min(month) AS start_month, max(month) AS end_month, count(*) AS months
FROM numbered WHERE value IS NOT NULL
GROUP BY economy, kind, value, grp
