-- uses: converted_drift
WITH counted AS (
    SELECT unnest([
        ('id', 'bigint', 'string', count(id), count(id) - count(fitted_id)),
        ('type', 'string', 'string', count(type), 0),
        ('title', 'string', 'string', count(title), 0),
        ('user', 'string', 'string', count("user"), 0),
        ('bot', 'boolean', 'string', count(bot), count(bot) - count(fitted_bot)),
        ('wiki', 'string', 'string', count(wiki), 0),
        ('timestamp', 'bigint', 'string', count("timestamp"),
            count("timestamp") - count(fitted_timestamp)),
        ('server_url', 'string', NULL, 0, 0),
        ('meta.uri', 'string', 'string', count(meta.uri), 0),
        ('meta.request_id', 'string', 'string', count(meta.request_id), 0),
        ('meta.id', 'string', 'string', count(meta.id), 0),
        ('meta.dt', 'string', 'string', count(meta.dt), 0),
        ('meta.domain', 'string', 'string', count(meta.domain), 0),
        ('meta.stream', 'string', 'string', count(meta.stream), 0),
        ('meta.topic', 'string', 'string', count(meta.topic), 0),
        ('meta.partition', 'bigint', 'bigint', count(meta."partition"), 0),
        ('meta.offset', 'bigint', 'bigint', count(meta."offset"), 0),
        ('length.old', 'bigint', 'int', count(length.old), 0),
        ('length.new', 'bigint', 'int', count(length.new), 0),
        ('_event_id', 'string', 'string', count(_event_id), 0),
        ('_ingested_at', 'string', 'string', count(_ingested_at), 0),
        ('_producer_instance', 'string', 'string', count(_producer_instance), 0),
        ('_extra_fields', 'string', 'string', count(_extra_fields), 0),
        ('_schema_version', 'string', 'string', count(_schema_version), 0),
        ('dt', 'date', 'date', count(dt), 0),
        ('hour', 'int', 'int', count(hour), 0),
        ('comment', NULL, 'string', count(comment), count(comment)),
        ('namespace', NULL, 'int', count(namespace), count(namespace)),
        ('tags', NULL, 'array<string>', count(tags), count(tags))
    ]) AS entry
    FROM converted_drift
)
SELECT
    entry[1] AS column_name,
    CASE
        WHEN entry[2] IS NULL THEN 'unknown'
        WHEN entry[3] IS NULL THEN 'missing'
        WHEN entry[2] = entry[3] THEN 'same'
        ELSE 'retyped'
    END AS status,
    entry[2] AS declared_type, entry[3] AS found_type,
    entry[4] AS filled_rows, entry[5] AS unfit_rows
FROM counted
