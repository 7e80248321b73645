-- The landed events with their struct fields as columns, values raw.
SELECT
    * EXCLUDE (meta, length),
    meta.uri AS meta_uri, meta.request_id AS meta_request_id, meta.id AS meta_id,
    meta.dt AS meta_dt, meta.domain AS meta_domain, meta.stream AS meta_stream,
    meta.topic AS meta_topic, meta."partition" AS meta_partition, meta."offset" AS meta_offset,
    length.old AS length_old, length.new AS length_new
FROM recent_changes
