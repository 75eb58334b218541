-- Restore months not preceded by reduce or restore.
SELECT economy, month, previous_stance FROM (
    SELECT economy, month, stance, lag(stance) OVER (PARTITION BY economy ORDER BY month) AS previous_stance
    FROM fct_regime
) AS x
WHERE stance = 'restore' AND (previous_stance IS NULL OR previous_stance NOT IN ('reduce', 'restore'))
