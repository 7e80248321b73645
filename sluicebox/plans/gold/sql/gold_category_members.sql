-- uses: events_with_json
WITH actions AS (
    SELECT
        wiki, title AS category, nfc_normalize(extra ->> 'member') AS member,
        extra ->> 'action' AS action, meta_dt, _event_id
    FROM events_with_json
    WHERE type = 'categorize' AND json_type(extra, 'member') = 'VARCHAR'
)
SELECT
    wiki, category, member, meta_dt AS added_at,
    starts_with(member, 'Category:') AS is_subcategory
FROM actions
WHERE action IN ('added', 'removed')
QUALIFY action = 'added' AND row_number() OVER (
    PARTITION BY wiki, category, member ORDER BY meta_dt DESC, _event_id DESC
) = 1
