-- Masked regime flags in long form, NULLs kept.
SELECT economy, month, 'S1' AS flag_key, f_s1 AS flag_on FROM fct_regime
UNION ALL SELECT economy, month, 'S2', f_s2 FROM fct_regime
UNION ALL SELECT economy, month, 'S3', f_s3 FROM fct_regime
UNION ALL SELECT economy, month, 'S4', f_s4 FROM fct_regime
UNION ALL SELECT economy, month, 'T1', f_t1 FROM fct_regime
UNION ALL SELECT economy, month, 'T2', f_t2 FROM fct_regime
UNION ALL SELECT economy, month, 'T3', f_t3 FROM fct_regime
UNION ALL SELECT economy, month, 'T4', f_t4 FROM fct_regime
UNION ALL SELECT economy, month, 'H1', f_h1 FROM fct_regime
UNION ALL SELECT economy, month, 'H2', f_h2 FROM fct_regime
UNION ALL SELECT economy, month, 'H3', f_h3 FROM fct_regime
