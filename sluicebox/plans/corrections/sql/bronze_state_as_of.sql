-- uses: flat_changes, flat_changes(bronze_corrections)
WITH winners AS (
    SELECT *
    FROM flat_changes_of_bronze_corrections
    WHERE _event_id IS NOT NULL AND change_op IN ('insert', 'update', 'delete')
        AND committed_at <= TIMESTAMPTZ '2024-01-20 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY _event_id ORDER BY change_seq DESC) = 1
), state AS (
    SELECT * FROM flat_changes ANTI JOIN winners USING (_event_id)
    WHERE try_cast(_ingested_at AS TIMESTAMPTZ) <= TIMESTAMPTZ '2024-01-20 00:00:00Z'
    UNION ALL BY NAME
    SELECT * FROM winners WHERE change_op <> 'delete'
)
SELECT
    _event_id, id, type, title, "user", bot, wiki, "timestamp", meta_dt, meta_offset,
    length_old, length_new, _ingested_at, dt, hour, change_seq
FROM state
