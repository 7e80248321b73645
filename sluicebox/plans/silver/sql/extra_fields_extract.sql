-- uses: events_with_json
SELECT
    _event_id,
    CASE WHEN _extra_fields IS NULL THEN 'missing' WHEN extra IS NULL THEN 'malformed'
        ELSE 'ok' END AS parse_status,
    CASE WHEN json_type(extra, '$.namespace') LIKE '%BIGINT'
        THEN try_cast(extra ->> '$.namespace' AS INTEGER) END AS namespace,
    CASE WHEN json_type(extra, '$.minor') = 'BOOLEAN'
        THEN (extra ->> '$.minor') = 'true' END AS minor,
    CASE WHEN json_type(extra, '$.comment') = 'VARCHAR' THEN extra ->> '$.comment' END AS comment,
    CASE WHEN json_type(extra, '$.log_type') = 'VARCHAR'
        THEN extra ->> '$.log_type' END AS log_type,
    CASE WHEN json_type(extra, '$.revision.old') LIKE '%BIGINT'
        THEN try_cast(extra ->> '$.revision.old' AS BIGINT) END AS revision_old,
    CASE WHEN json_type(extra, '$.revision.new') LIKE '%BIGINT'
        THEN try_cast(extra ->> '$.revision.new' AS BIGINT) END AS revision_new
FROM events_with_json
