-- Series dimension per economy: every configuration row for every economy, with that economy's metadata.
WITH economies AS (SELECT DISTINCT economy FROM series_fetches)
SELECT e.economy, c.series_id, c.title_display, coalesce(m.title, c.series_id) AS title_source,
       m.units, m.units_short, coalesce(m.frequency_short, c.freq) AS frequency_short,
       m.seasonal_adjustment_short, c.pillar, c.role, c.is_derived, c.derived_from, c.origin,
       m.observation_start, m.observation_end, m.last_updated
FROM economies AS e
CROSS JOIN series_config AS c
LEFT JOIN stage_series_metadata AS m ON m.economy = e.economy AND m.series_id = c.series_id
