-- Latest metadata entry per economy and document id, from the landing winners.
SELECT economy, e.id AS series_id, e.title, e.units, e.units_short, e.frequency, e.frequency_short,
       e.seasonal_adjustment, e.seasonal_adjustment_short,
       TRY_CAST(e.observation_start AS DATE) AS observation_start,
       TRY_CAST(e.observation_end AS DATE) AS observation_end,
       e.last_updated, ingested_at AS _ingested_at
FROM (
    SELECT economy, ingested_at, unnest(ss) AS e, unnest(range(len(ss))) AS pos
    FROM (
        SELECT economy, ingested_at,
               from_json(json_extract(m, '$.seriess'),
                         '[{"id":"VARCHAR","title":"VARCHAR","units":"VARCHAR","units_short":"VARCHAR","frequency":"VARCHAR","frequency_short":"VARCHAR","seasonal_adjustment":"VARCHAR","seasonal_adjustment_short":"VARCHAR","observation_start":"VARCHAR","observation_end":"VARCHAR","last_updated":"VARCHAR"}]') AS ss
        FROM (
            SELECT economy, ingested_at,
                   CASE WHEN json_valid(series_meta) THEN
                       CASE WHEN json_type(series_meta) = 'OBJECT' THEN series_meta END END AS m
            FROM fetch_winners
        ) AS v
        WHERE m IS NOT NULL AND json_type(m, '$.seriess') = 'ARRAY'
    ) AS p
) AS x
WHERE e.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY economy, e.id ORDER BY ingested_at DESC, pos DESC) = 1
