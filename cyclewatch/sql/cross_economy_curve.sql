-- Yields of complete curve days beside the median of the economies complete on the same day.
SELECT economy, observation_date, series_id, tenor_years, tenor_label, value AS yield,
       count(*) OVER peers AS economies, median(value) OVER peers AS median_yield,
       value - median(value) OVER peers AS gap
FROM complete_curve_days
JOIN stage_observations USING (economy, observation_date)
JOIN curve_tenors USING (series_id)
WINDOW peers AS (PARTITION BY observation_date, series_id)
