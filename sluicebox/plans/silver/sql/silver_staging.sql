-- uses: judged_changes
SELECT
    id, type, title, "user", bot, wiki, "timestamp", server_url, _event_id, _ingested_at,
    _producer_instance, _extra_fields, _schema_version, meta_uri, meta_request_id, meta_id,
    meta_dt, meta_domain, meta_stream, meta_topic, meta_partition, meta_offset, length_old,
    length_new, _ingestion_latency_seconds, _is_late_arrival, _silver_loaded_at, dt, hour,
    _dq_failure_reasons
FROM judged_changes
