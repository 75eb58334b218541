-- Days on which every curve tenor has a non-NULL staged value (relational division).
SELECT o.economy, o.observation_date
FROM stage_observations AS o
JOIN curve_tenors AS t ON t.series_id = o.series_id
WHERE o.value IS NOT NULL
GROUP BY o.economy, o.observation_date
HAVING count(DISTINCT o.series_id) = (SELECT count(DISTINCT series_id) FROM curve_tenors)
