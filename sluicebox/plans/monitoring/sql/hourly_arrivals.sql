-- Accepted rows by hour of arrival, with the greatest publication time of all earlier hours.
-- uses: silver_staging
SELECT
    _event_id, wiki, meta_dt,
    date_trunc('hour', _ingested_at) AS arrival_hour,
    max(meta_dt) OVER (
        ORDER BY arrival_hour RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ) AS high_mark
FROM silver_staging
WHERE _dq_failure_reasons = '' AND _ingested_at IS NOT NULL
