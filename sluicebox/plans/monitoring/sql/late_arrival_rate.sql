-- uses: valid_events
SELECT
    dt, _producer_instance,
    count(*) AS event_count,
    count(*) FILTER (_is_late_arrival) AS late_count,
    count(*) FILTER (_ingestion_latency_seconds IS NULL) AS unknown_count,
    100.0 * late_count / event_count AS late_pct
FROM valid_events
GROUP BY dt, _producer_instance
