-- uses: valid_events
SELECT
    wiki, title, count(*) OVER page AS change_count, min(meta_dt) OVER page AS first_seen,
    _event_id AS last_event_id, meta_dt AS last_seen, "user" AS last_user,
    length_new AS current_length
FROM valid_events
WHERE type IN ('edit', 'new')
WINDOW page AS (PARTITION BY wiki, title)
QUALIFY row_number() OVER (PARTITION BY wiki, title ORDER BY meta_dt DESC, _event_id DESC) = 1
