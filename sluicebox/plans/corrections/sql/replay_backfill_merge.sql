-- uses: valid_events, valid_events(replayed_changes)
WITH incoming AS (
    SELECT s.*, CASE WHEN t.wiki IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM valid_events_of_replayed_changes AS s LEFT JOIN valid_events AS t USING (_event_id)
    WHERE (s.bot, s.length_new, s.length_old, s."timestamp", s.title, s.type, s."user", s.wiki)
        IS DISTINCT FROM
        (t.bot, t.length_new, t.length_old, t."timestamp", t.title, t.type, t."user", t.wiki)
), merged AS (
    SELECT * FROM incoming
    UNION ALL BY NAME
    SELECT *, 'kept' AS merge_action FROM valid_events ANTI JOIN incoming USING (_event_id)
)
SELECT
    _event_id, merge_action, type, title, "user", bot, wiki, "timestamp", meta_dt, _ingested_at,
    _producer_instance, length_old, length_new, _is_late_arrival, dt
FROM merged
