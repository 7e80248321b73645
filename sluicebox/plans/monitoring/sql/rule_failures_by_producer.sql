-- uses: judged_changes
SELECT
    _producer_instance, _schema_version, rule,
    count(*) AS failed_rows,
    group_rows,
    100.0 * count(*) / group_rows AS failed_pct,
    min(_ingested_at) AS first_seen,
    max(_ingested_at) AS last_seen
FROM (
    SELECT *, count(*) OVER (PARTITION BY _producer_instance, _schema_version) AS group_rows
    FROM judged_changes
) UNPIVOT (broken FOR rule IN (
    missing_event_id, missing_title, missing_wiki, missing_meta_dt, bad_type, control_in_title,
    new_with_old_length, bad_timestamp, wrong_date
))
WHERE broken
GROUP BY _producer_instance, _schema_version, rule, group_rows
