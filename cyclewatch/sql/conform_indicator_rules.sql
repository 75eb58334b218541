-- Authored rules with their fixed columns.
SELECT key, monitor_group, title, unit, score_rule, score_t1, score_t2, flag_key, flag_rule, flag_threshold,
       ref_lines, TRY_CAST(first_month AS DATE) AS first_month, CASE WHEN clip THEN 1 ELSE 0 END AS clip
FROM indicator_rules
