-- uses: valid_events
WITH measured AS (
    SELECT wiki, 'ingestion' AS measure, _ingestion_latency_seconds AS seconds FROM valid_events
    UNION ALL
    SELECT wiki, 'end_to_end', date_diff('second', meta_dt, _silver_loaded_at) FROM valid_events
)
SELECT
    wiki, measure, count(seconds) AS value_count, min(seconds) AS min_seconds,
    avg(seconds) AS mean_seconds, quantile_cont(seconds, 0.5) AS p50_seconds,
    quantile_cont(seconds, 0.95) AS p95_seconds, max(seconds) AS max_seconds
FROM measured
GROUP BY wiki, measure
