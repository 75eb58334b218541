-- Every observation of every winning landing whose body is a valid, consistent document.
SELECT economy, series_id, observation_date, value, realtime_start, realtime_end, _ingested_at, pos
FROM (
    SELECT economy, series_id, ingested_at AS _ingested_at,
           TRY_CAST(o.date AS DATE) AS observation_date,
           CASE WHEN regexp_full_match(o.value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(o.value AS DOUBLE) END AS value,
           TRY_CAST(o.realtime_start AS DATE) AS realtime_start,
           TRY_CAST(o.realtime_end AS DATE) AS realtime_end,
           pos
    FROM (
        SELECT economy, series_id, ingested_at, unnest(obs) AS o, unnest(range(len(obs))) AS pos
        FROM (
            SELECT economy, series_id, ingested_at,
                   from_json(json_extract(body, '$.observations'),
                             '[{"date":"VARCHAR","realtime_start":"VARCHAR","realtime_end":"VARCHAR","value":"VARCHAR"}]') AS obs,
                   json_exists(body, '$.error_code') AS has_error,
                   json_type(body, '$.observations') AS obs_type,
                   json_extract_string(body, '$.count') AS count_text,
                   json_array_length(body, '$.observations') AS n_obs
            FROM (
                SELECT economy, series_id, ingested_at,
                       CASE WHEN json_valid(response) AND json_type(response) = 'OBJECT' THEN response END AS body
                FROM fetch_winners
            ) AS valid_bodies
            WHERE body IS NOT NULL
        ) AS parsed
        WHERE NOT has_error AND obs_type = 'ARRAY'
          AND (count_text IS NULL OR TRY_CAST(count_text AS BIGINT) IS NOT DISTINCT FROM n_obs)
    ) AS elements
) AS typed
