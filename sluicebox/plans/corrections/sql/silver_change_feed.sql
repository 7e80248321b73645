-- uses: valid_events, corrected, valid_events(corrected), winning_corrections
WITH old_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM valid_events)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (_event_id))))
), new_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM valid_events_of_corrected)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (_event_id))))
), updates AS (
    SELECT _event_id, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM old_cells JOIN new_cells USING (_event_id, name)
    WHERE old_cells.value IS DISTINCT FROM new_cells.value
    GROUP BY _event_id
)
SELECT
    _event_id,
    CASE WHEN o.wiki IS NULL THEN 'insert' WHEN n.wiki IS NULL THEN 'delete'
        ELSE 'update' END AS change_op,
    change_seq, changed_columns,
    o.wiki AS old_wiki, n.wiki AS new_wiki, o.title AS old_title, n.title AS new_title,
    o."user" AS old_user, n."user" AS new_user,
    o.length_new AS old_length_new, n.length_new AS new_length_new
FROM valid_events AS o
FULL JOIN valid_events_of_corrected AS n USING (_event_id)
LEFT JOIN updates USING (_event_id)
LEFT JOIN winning_corrections USING (_event_id)
WHERE o.wiki IS NULL OR n.wiki IS NULL OR changed_columns IS NOT NULL
