-- uses: flat_changes(bronze_corrections)
SELECT DISTINCT
    change_seq, timezone('UTC', committed_at) AS committed_at, _event_id, id, type, title, "user",
    bot, wiki, "timestamp", meta_dt, meta_offset, length_old, length_new, _ingested_at, dt, hour
FROM flat_changes_of_bronze_corrections
WHERE change_op = 'insert'
