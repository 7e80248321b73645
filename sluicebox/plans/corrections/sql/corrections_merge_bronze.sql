-- uses: corrected, flat_changes(corrected)
SELECT
    _event_id, id, type, title, "user", bot, wiki, "timestamp", meta_dt, meta_offset,
    length_old, length_new, _ingested_at, dt, hour, change_seq
FROM flat_changes_of_corrected
