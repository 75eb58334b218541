-- Regime rows with a NULL required column.
SELECT economy, month, col AS "column" FROM (
    SELECT economy, month, 'month' AS col, month IS NULL AS bad FROM fct_regime
    UNION ALL SELECT economy, month, 'stance', stance IS NULL FROM fct_regime
    UNION ALL SELECT economy, month, 'n_s', n_s IS NULL FROM fct_regime
    UNION ALL SELECT economy, month, 'n_t', n_t IS NULL FROM fct_regime
    UNION ALL SELECT economy, month, 'n_h', n_h IS NULL FROM fct_regime
    UNION ALL SELECT economy, month, 's24', s24 IS NULL FROM fct_regime
    UNION ALL SELECT economy, month, 'season_carried', season_carried IS NULL FROM fct_regime
    UNION ALL SELECT economy, month, 'in_display_window', in_display_window IS NULL FROM fct_regime
) AS u WHERE bad
