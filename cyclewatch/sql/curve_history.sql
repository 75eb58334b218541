-- Curve shape on every complete day: mean level, 3m-10y and 2y-10y slopes, 2-5-10 butterfly.
SELECT d.economy, d.observation_date, avg(o.value) AS level,
       max(o.value) FILTER (WHERE t.tenor_years = 10) - max(o.value) FILTER (WHERE t.tenor_years = 0.25) AS slope_3m_10y,
       max(o.value) FILTER (WHERE t.tenor_years = 10) - max(o.value) FILTER (WHERE t.tenor_years = 2) AS slope_2y_10y,
       2 * max(o.value) FILTER (WHERE t.tenor_years = 5) - max(o.value) FILTER (WHERE t.tenor_years = 2)
           - max(o.value) FILTER (WHERE t.tenor_years = 10) AS butterfly_2_5_10
FROM complete_curve_days AS d
JOIN stage_observations AS o ON o.economy = d.economy AND o.observation_date = d.observation_date
JOIN curve_tenors AS t ON t.series_id = o.series_id
GROUP BY d.economy, d.observation_date
