-- The wiki records in the lines of the snapshot files.
WITH objects AS (
    SELECT file_name, CASE WHEN json_valid(line) THEN line::JSON END AS record
    FROM wiki_snapshot_lines
)
SELECT
    file_name,
    record ->> 'wiki_code' AS wiki_code,
    record ->> 'language_name' AS language_name,
    record ->> 'project_type' AS project_type,
    CASE WHEN json_type(record, 'is_closed') = 'BOOLEAN'
        THEN (record ->> 'is_closed') = 'true' END AS is_closed,
    timezone('UTC', try_cast(record ->> '_snapshot_fetched_at' AS TIMESTAMPTZ))
        AS _snapshot_fetched_at
FROM objects
WHERE (record ->> 'wiki_code') IS NOT NULL
