-- Every delivery, typed and normalized, with its raw epoch and the outcome of each rule.
-- The clock is 2024-01-31 00:00 UTC, epoch 1706659200.
-- uses: flat_changes
WITH typed AS (
    SELECT
        * REPLACE (
            -- In pieces, because nfc_normalize stops at a NUL.
            array_to_string([nfc_normalize(p) FOR p IN split(title, chr(0))], chr(0)) AS title,
            array_to_string([nfc_normalize(p) FOR p IN split("user", chr(0))], chr(0)) AS "user",
            timezone('UTC', try_cast(meta_dt AS TIMESTAMPTZ)) AS meta_dt,
            timezone('UTC', try_cast(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
            CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp("timestamp" * 1000000) END AS "timestamp"
        ),
        "timestamp" AS raw_epoch,
        "timestamp" BETWEEN -9000000000000 AND 9000000000000 AS epoch_in_range
    FROM flat_changes
), checked AS (
    SELECT
        *,
        (floor(epoch_us(_ingested_at) / 1e6) - floor(epoch_us(meta_dt) / 1e6))::BIGINT
            AS _ingestion_latency_seconds,
        _event_id IS NULL AS missing_event_id,
        title IS NULL AS missing_title,
        wiki IS NULL AS missing_wiki,
        meta_dt IS NULL AS missing_meta_dt,
        type NOT IN ('edit', 'new', 'log', 'categorize') AS bad_type,
        regexp_matches(title, '[\x00-\x08\x0B\x0C\x0E-\x1F]') AS control_in_title,
        type = 'new' AND length_old <> 0 AS new_with_old_length,
        raw_epoch > 1706659200 + 300 OR NOT epoch_in_range AS bad_timestamp,
        epoch_in_range AND dt - DATE '1970-01-01' <> floor(raw_epoch / 86400) AS wrong_date
    FROM typed
), dimensions AS (
    SELECT
        *,
        missing_event_id OR missing_title OR missing_wiki OR missing_meta_dt AS incomplete,
        bad_type OR control_in_title AS invalid,
        new_with_old_length OR bad_timestamp AS inaccurate
    FROM checked
)
SELECT
    *,
    coalesce(_ingestion_latency_seconds > 600, false) AS _is_late_arrival,
    TIMESTAMP '2024-01-31' AS _silver_loaded_at,
    concat_ws('+',
        CASE WHEN incomplete THEN 'completeness' END,
        CASE WHEN invalid THEN 'validity' END,
        CASE WHEN inaccurate THEN 'accuracy' END,
        CASE WHEN wrong_date THEN 'consistency' END
    ) AS _dq_failure_reasons
FROM dimensions
