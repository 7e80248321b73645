-- uses: silver_staging
WITH steps AS (
    SELECT
        _producer_instance,
        date_trunc('second', lag(_ingested_at) OVER (
            PARTITION BY _producer_instance ORDER BY _ingested_at
        )) AS silent_from,
        date_trunc('second', _ingested_at) AS silent_until
    FROM silver_staging
    WHERE _producer_instance IS NOT NULL AND _ingested_at IS NOT NULL
)
SELECT *, date_diff('second', silent_from, silent_until) AS silent_seconds
FROM steps
WHERE silent_seconds > 600
