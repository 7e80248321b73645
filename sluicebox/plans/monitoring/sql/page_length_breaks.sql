-- uses: valid_events
SELECT
    _event_id, wiki, title, meta_dt, length_old,
    lag(_event_id) OVER page AS previous_event_id,
    lag(length_new) OVER page AS previous_length_new,
    length_old - previous_length_new AS unexplained_change
FROM valid_events
WHERE type IN ('edit', 'new')
WINDOW page AS (PARTITION BY wiki, title ORDER BY meta_dt, _event_id)
QUALIFY type = 'edit' AND unexplained_change <> 0
