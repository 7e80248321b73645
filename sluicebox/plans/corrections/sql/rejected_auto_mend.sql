-- uses: valid_events, mended, judged_changes(mended), valid_events(mended)
SELECT
    v._event_id, min(j.mended_columns) AS mended_columns,
    v.wiki, v.type, v.title, v."timestamp", v.dt
FROM valid_events_of_mended AS v
JOIN judged_changes_of_mended AS j
    ON j._event_id = v._event_id
    AND (j._ingested_at, j.meta_offset, j.id, j.type, j.title, j."user", j.wiki, j."timestamp")
        IS NOT DISTINCT FROM
        (v._ingested_at, v.meta_offset, v.id, v.type, v.title, v."user", v.wiki, v."timestamp")
WHERE v._event_id NOT IN (SELECT _event_id FROM valid_events) AND j._dq_failure_reasons = ''
GROUP BY ALL
