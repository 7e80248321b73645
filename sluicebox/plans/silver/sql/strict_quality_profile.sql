-- uses: judged_changes
SELECT
    _event_id, wiki, meta_offset,
    _dq_failure_reasons AS default_reasons,
    concat_ws('+',
        CASE WHEN incomplete OR id IS NULL OR type IS NULL OR raw_epoch IS NULL
            OR _ingested_at IS NULL THEN 'completeness' END,
        CASE WHEN invalid OR regexp_matches("user", '[\x00-\x08\x0B\x0C\x0E-\x1F]')
            THEN 'validity' END,
        CASE WHEN inaccurate OR raw_epoch < epoch(TIMESTAMP '2001-01-01')
            OR meta_dt > TIMESTAMP '2024-01-31 00:05:00' THEN 'accuracy' END,
        CASE WHEN wrong_date
            OR (epoch_in_range AND hour <> ((raw_epoch % 86400 + 86400) % 86400) // 3600)
            THEN 'consistency' END
    ) AS strict_reasons
FROM judged_changes
WHERE strict_reasons <> ''
