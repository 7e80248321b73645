-- uses: silver_staging
SELECT
    _event_id,
    count(*) AS copies,
    count(DISTINCT _producer_instance) AS producer_count,
    min(_ingested_at) AS first_ingested_at,
    max(_ingested_at) AS last_ingested_at,
    max(meta_dt) > min(meta_dt) + INTERVAL 2 HOUR AS beyond_watermark,
    count(DISTINCT (type, title, "user", bot, wiki, "timestamp", length_old, length_new)) > 1
        AS conflicting
FROM silver_staging
WHERE _dq_failure_reasons = ''
GROUP BY _event_id
HAVING count(*) > 1
