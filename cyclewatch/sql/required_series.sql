-- Fetch targets: fastest cadence wins, ties to the first candidate.
WITH candidates AS (
    SELECT id AS series_id, ingest, section AS origin,
           CASE section WHEN 'series' THEN 0 ELSE 2 END AS sec, position, 0 AS item
    FROM series_catalog WHERE section IN ('series', 'context')
    UNION ALL
    SELECT input, ingest, 'derived:' || id, 1, position, item
    FROM (
        SELECT id, ingest, position, unnest(inputs) AS input, unnest(range(len(inputs))) AS item
        FROM series_catalog WHERE section = 'derived'
    ) AS d
    WHERE input IS NOT NULL
)
SELECT series_id, ingest, origin FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY series_id
    ORDER BY CASE ingest WHEN 'daily' THEN 0 WHEN 'weekly' THEN 1 WHEN 'monthly' THEN 2 ELSE 3 END,
             sec, position, item) = 1
