-- Long monitor: non-NULL indicator values joined to their rules, scored, with the linked flag.
WITH long AS (
    SELECT economy, month, indicator, raw FROM (
        SELECT economy, month, 'ff12' AS indicator, ff12 AS raw FROM fct_regime
        UNION ALL SELECT economy, month, 'spr', spr FROM fct_regime
        UNION ALL SELECT economy, month, 'y1012', y1012 FROM fct_regime
        UNION ALL SELECT economy, month, 'baa12', baa12 FROM fct_regime
        UNION ALL SELECT economy, month, 'usd12', usd12 FROM fct_regime
        UNION ALL SELECT economy, month, 'y2ff', y2ff FROM fct_regime
        UNION ALL SELECT economy, month, 'ffgap', ffgap FROM fct_regime
        UNION ALL SELECT economy, month, 'sloos', sloos FROM fct_regime
        UNION ALL SELECT economy, month, 'sahm', sahm FROM fct_regime
        UNION ALL SELECT economy, month, 'claims', claims FROM fct_regime
        UNION ALL SELECT economy, month, 'spxgap', spxgap FROM fct_regime
        UNION ALL SELECT economy, month, 'baa', baa FROM fct_regime
    ) AS u
    WHERE raw IS NOT NULL
),
rules AS (
    SELECT key, monitor_group, title, unit, score_rule, score_t1, score_t2, flag_key, flag_threshold, ref_lines,
           TRY_CAST(first_month AS DATE) AS first_month, CASE WHEN clip THEN 1 ELSE 0 END AS clip
    FROM indicator_rules
)
SELECT l.economy, l.month, l.indicator, r.monitor_group, r.title, r.unit,
       CASE WHEN r.unit = 'k' THEN l.raw / 1000 ELSE l.raw END AS value,
       CAST(CASE r.score_rule
            WHEN 'le' THEN CASE WHEN l.raw <= r.score_t1 THEN 2 ELSE -2 END
            WHEN 'ge' THEN CASE WHEN l.raw >= r.score_t1 THEN 2 ELSE -2 END
            WHEN 'band' THEN CASE WHEN l.raw >= r.score_t1 THEN 2 WHEN l.raw >= r.score_t2 THEN 0 ELSE -2 END
       END AS INTEGER) AS score,
       r.flag_key, f.flag_on, r.score_t1, r.score_t2, r.flag_threshold, r.ref_lines, r.clip,
       true AS in_display_window
FROM long AS l
JOIN rules AS r ON r.key = l.indicator
LEFT JOIN regime_flags_long AS f
  ON f.economy = l.economy AND f.month = l.month AND f.flag_key = upper(r.flag_key)
WHERE r.first_month IS NULL OR l.month >= r.first_month
