-- uses: valid_events, valid_events(replayed_changes)
WITH compared AS (
    SELECT
        _event_id,
        CASE WHEN o.wiki IS NULL THEN 'missing' WHEN t.wiki IS NULL THEN 'extra'
            ELSE 'different' END AS status,
        concat_ws(',',
            CASE WHEN o.bot IS DISTINCT FROM t.bot THEN 'bot' END,
            CASE WHEN o.length_new IS DISTINCT FROM t.length_new THEN 'length_new' END,
            CASE WHEN o.length_old IS DISTINCT FROM t.length_old THEN 'length_old' END,
            CASE WHEN o."timestamp" IS DISTINCT FROM t."timestamp" THEN 'timestamp' END,
            CASE WHEN o.title IS DISTINCT FROM t.title THEN 'title' END,
            CASE WHEN o.type IS DISTINCT FROM t.type THEN 'type' END,
            CASE WHEN o."user" IS DISTINCT FROM t."user" THEN 'user' END,
            CASE WHEN o.wiki IS DISTINCT FROM t.wiki THEN 'wiki' END
        ) AS differing,
        coalesce(o.wiki, t.wiki) AS wiki,
        coalesce(o.dt, t.dt) AS dt
    FROM (FROM valid_events WHERE dt IN ('2024-01-17', '2024-01-18')) AS o
    FULL JOIN (FROM valid_events_of_replayed_changes WHERE dt IN ('2024-01-17', '2024-01-18')) AS t
        USING (_event_id)
)
SELECT
    _event_id, status, CASE WHEN status = 'different' THEN differing END AS differing_columns,
    wiki, dt
FROM compared
WHERE differing <> ''
