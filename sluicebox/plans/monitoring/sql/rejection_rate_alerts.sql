-- uses: silver_staging
WITH daily AS (
    SELECT
        _producer_instance, _ingested_at::DATE AS ingest_date, count(*) AS row_count,
        count(*) FILTER (_dq_failure_reasons <> '') AS rejected_count
    FROM silver_staging
    WHERE _ingested_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    100.0 * d.rejected_count / d.row_count AS rejected_pct,
    100 * sum(b.rejected_count) / sum(b.row_count) AS baseline_pct,
    coalesce(d.rejected_count * sum(b.row_count) > 3 * sum(b.rejected_count) * d.row_count, false)
        AS alert
FROM daily AS d
LEFT JOIN daily AS b ON b._producer_instance IS NOT DISTINCT FROM d._producer_instance
    AND b.ingest_date BETWEEN d.ingest_date - 7 AND d.ingest_date - 1
GROUP BY d._producer_instance, d.ingest_date, d.row_count, d.rejected_count
