-- Works out the state afresh at every moment at which something happened to an event.
-- uses: valid_events, judged_changes(bronze_corrections)
WITH corrections AS (
    FROM judged_changes_of_bronze_corrections
    WHERE _event_id IS NOT NULL AND change_op IN ('insert', 'update', 'delete')
), steps AS (
    SELECT
        _event_id, since, change_seq,
        CASE WHEN change_op = 'delete' THEN 'deleted'
            WHEN _dq_failure_reasons <> '' THEN 'rejected' ELSE 'updated' END AS effect,
        CASE WHEN effect = 'updated' THEN struct_pack(
            id, type, title, "user", bot, wiki, "timestamp", server_url, _ingested_at,
            _producer_instance, _extra_fields, _schema_version, meta_uri, meta_request_id, meta_id,
            meta_dt, meta_domain, meta_stream, meta_topic, meta_partition, meta_offset, length_old,
            length_new, dt, hour
        ) END AS event
    FROM (
        SELECT *, _ingested_at AS since FROM valid_events WHERE since IS NOT NULL
        UNION ALL BY NAME
        SELECT *, timezone('UTC', committed_at::TIMESTAMPTZ) AS since FROM corrections
    )
), states AS (
    SELECT _event_id, moment, change_seq, effect, event
    FROM (SELECT DISTINCT _event_id, since AS moment FROM steps) JOIN steps USING (_event_id)
    WHERE since <= moment
    QUALIFY row_number() OVER (
        PARTITION BY _event_id, moment ORDER BY change_seq DESC NULLS LAST
    ) = 1
), periods AS (
    SELECT *, lead(moment) OVER in_time AS valid_to, lead(effect) OVER in_time AS ended_by
    FROM (
        FROM states
        QUALIFY event IS DISTINCT FROM lag(event) OVER (PARTITION BY _event_id ORDER BY moment)
    )
    WINDOW in_time AS (PARTITION BY _event_id ORDER BY moment)
)
SELECT
    _event_id, (row_number() OVER (PARTITION BY _event_id ORDER BY moment))::INT AS version,
    moment AS valid_from, valid_to, change_seq, ended_by, event.type, event.title, event."user",
    event.bot, event.wiki, event."timestamp", event.meta_dt, event.length_old, event.length_new,
    event.dt
FROM periods
WHERE effect = 'updated'
