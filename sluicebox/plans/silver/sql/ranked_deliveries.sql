-- Every staged row with its place among the copies of its event. Structs sort NULL fields last.
-- uses: silver_staging
SELECT
    *,
    row_number() OVER (
        PARTITION BY _event_id ORDER BY _ingested_at NULLS LAST, meta_offset NULLS LAST, staged
    ) AS place
FROM silver_staging AS staged
