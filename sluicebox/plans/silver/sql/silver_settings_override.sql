-- uses: judged_changes
SELECT
    _dq_failure_reasons AS default_reasons,
    concat_ws('+',
        CASE WHEN incomplete THEN 'completeness' END,
        CASE WHEN invalid THEN 'validity' END,
        CASE WHEN inaccurate OR raw_epoch > 1706659200 + 299 THEN 'accuracy' END,
        CASE WHEN wrong_date THEN 'consistency' END
    ) AS custom_reasons,
    _is_late_arrival AS default_late,
    coalesce(_ingestion_latency_seconds > 3600, false) AS custom_late,
    count(*) AS row_count
FROM judged_changes
GROUP BY ALL
