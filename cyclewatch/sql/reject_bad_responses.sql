-- Rows whose response cannot be staged, with the first reason that applies.
SELECT DISTINCT fetch_id, economy, series_id, ingested_at, reason
FROM (
    SELECT fetch_id, economy, series_id, ingested_at,
           CASE WHEN body IS NULL THEN 'invalid_json'
                WHEN json_exists(body, '$.error_code') OR coalesce(json_type(body, '$.observations'), '') <> 'ARRAY'
                    THEN 'error_document'
                WHEN json_extract_string(body, '$.count') IS NOT NULL
                     AND TRY_CAST(json_extract_string(body, '$.count') AS BIGINT)
                         IS DISTINCT FROM json_array_length(body, '$.observations')
                    THEN 'count_mismatch'
           END AS reason
    FROM (
        SELECT fetch_id, economy, series_id, ingested_at,
               CASE WHEN json_valid(response) THEN
                   CASE WHEN json_type(response) = 'OBJECT' THEN response END END AS body
        FROM series_fetches
    ) AS b
) AS r
WHERE reason IS NOT NULL
