-- uses: valid_events
WITH edits AS (
    SELECT *, row_number() OVER (PARTITION BY wiki, title ORDER BY meta_dt, _event_id) AS turn
    FROM valid_events
    WHERE type = 'edit'
)
SELECT
    e._event_id, e.wiki, e.title, e."user",
    r._event_id AS revert_event_id, r."user" AS revert_user,
    date_diff('second', e.meta_dt, r.meta_dt) AS seconds_to_revert
FROM edits AS e JOIN edits AS r ON r.wiki = e.wiki AND r.title = e.title AND r.turn = e.turn + 1
WHERE e.length_old <> e.length_new AND r.length_old = e.length_new AND r.length_new = e.length_old
    AND r."user" <> e."user" AND r.meta_dt <= e.meta_dt + INTERVAL 24 HOUR
