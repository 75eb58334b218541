-- Maximal runs of landings that agree on an observation's value, with the days each was current.
WITH landed AS (
    SELECT economy, series_id, observation_date, _ingested_at, arg_max(struct_pack(v := value), pos).v AS value
    FROM revision_rows WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3, 4
),
compared AS (
    SELECT *, row_number() OVER w AS place, lag(value) OVER w AS value_before
    FROM landed WINDOW w AS (PARTITION BY economy, series_id, observation_date ORDER BY _ingested_at)
)
SELECT economy, series_id, observation_date, value, _ingested_at AS realtime_start,
       coalesce(lead(_ingested_at) OVER (PARTITION BY economy, series_id, observation_date ORDER BY _ingested_at) - 1,
                DATE '9999-12-31') AS realtime_end
FROM compared
WHERE place = 1 OR value IS DISTINCT FROM value_before
