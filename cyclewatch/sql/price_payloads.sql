-- One payload per download: usable closes, one per trading day (later bar wins), six-decimal text, sorted.
WITH usable AS (
    SELECT economy, series_id, downloaded_at, CAST(ts AS DATE) AS d, close
    FROM price_bars
    WHERE close IS NOT NULL AND NOT isnan(close)
    QUALIFY row_number() OVER (
        PARTITION BY economy, series_id, downloaded_at, CAST(ts AS DATE) ORDER BY ts DESC) = 1
),
downloads AS (
    SELECT economy, series_id, downloaded_at, max(symbol) AS symbol FROM price_bars GROUP BY 1, 2, 3
),
payload AS (
    SELECT economy, series_id, downloaded_at,
           list(struct_pack(date := strftime(d, '%Y-%m-%d'), value := printf('%.6f', close)) ORDER BY d) AS obs
    FROM usable GROUP BY 1, 2, 3
)
SELECT w.economy, w.series_id, w.downloaded_at, w.symbol, CAST(coalesce(len(p.obs), 0) AS BIGINT) AS count,
       p.obs[1].date AS observation_start, p.obs[len(p.obs)].date AS observation_end,
       coalesce(p.obs, []) AS observations, p.obs IS NULL AS error
FROM downloads AS w
LEFT JOIN payload AS p ON p.economy = w.economy AND p.series_id = w.series_id AND p.downloaded_at = w.downloaded_at
