-- Labels, counts and memory of the regime mart, as the streaming refresh keeps them.
SELECT economy, month, season, phase, stance, n_s, n_t, n_h, s24 FROM fct_regime
