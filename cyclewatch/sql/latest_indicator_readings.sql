-- Latest monitor row per economy and indicator.
SELECT economy, indicator, month, value, score, flag_key, flag_on FROM indicator_monitor
QUALIFY row_number() OVER (PARTITION BY economy, indicator ORDER BY month DESC) = 1
