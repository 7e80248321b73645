-- uses: flat_changes(bronze_corrections)
WITH changes AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', committed_at) AS committed_at)
    FROM flat_changes_of_bronze_corrections
    WHERE _event_id IS NOT NULL AND change_op IN ('insert', 'update', 'delete')
)
SELECT
    change_seq, _event_id, change_op,
    (row_number() OVER event)::INTEGER AS version,
    committed_at AS valid_from,
    lead(committed_at) OVER event AS valid_to,
    lead(change_seq) OVER event IS NULL AND change_op <> 'delete' AS is_current,
    CASE WHEN change_op <> 'delete' AND lag(change_op) OVER event <> 'delete' THEN concat_ws(',',
        CASE WHEN bot IS DISTINCT FROM lag(bot) OVER event THEN 'bot' END,
        CASE WHEN dt IS DISTINCT FROM lag(dt) OVER event THEN 'dt' END,
        CASE WHEN length_new IS DISTINCT FROM lag(length_new) OVER event THEN 'length.new' END,
        CASE WHEN length_old IS DISTINCT FROM lag(length_old) OVER event THEN 'length.old' END,
        CASE WHEN "timestamp" IS DISTINCT FROM lag("timestamp") OVER event THEN 'timestamp' END,
        CASE WHEN title IS DISTINCT FROM lag(title) OVER event THEN 'title' END,
        CASE WHEN type IS DISTINCT FROM lag(type) OVER event THEN 'type' END,
        CASE WHEN "user" IS DISTINCT FROM lag("user") OVER event THEN 'user' END,
        CASE WHEN wiki IS DISTINCT FROM lag(wiki) OVER event THEN 'wiki' END
    ) END AS changed_fields
FROM changes
WINDOW event AS (PARTITION BY _event_id ORDER BY change_seq)
