-- uses: valid_events
SELECT
    _producer_instance, dt, count(*) AS event_count,
    quantile_cont(_ingestion_latency_seconds, 0.5) AS median_seconds,
    median_seconds - quantile_cont(median_seconds, 0.5) OVER (PARTITION BY dt) AS offset_seconds,
    median_seconds < 0 AS clock_behind
FROM valid_events
WHERE _producer_instance IS NOT NULL AND dt IS NOT NULL AND _ingestion_latency_seconds IS NOT NULL
GROUP BY _producer_instance, dt
