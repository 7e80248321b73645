-- uses: converted_drift
SELECT
    _event_id, dt, comment, namespace,
    nullif(concat_ws(',',
        CASE WHEN bot IS NOT NULL AND fitted_bot IS NULL THEN 'bot' END,
        CASE WHEN id IS NOT NULL AND fitted_id IS NULL THEN 'id' END,
        CASE WHEN tags IS NOT NULL THEN 'tags' END,
        CASE WHEN "timestamp" IS NOT NULL AND fitted_timestamp IS NULL THEN 'timestamp' END
    ), '') AS rescued_columns
FROM converted_drift
