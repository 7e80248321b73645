-- uses: valid_events, wiki_records
SELECT _event_id, wiki, meta_dt, _snapshot_fetched_at, language_name, project_type, is_closed
FROM valid_events LEFT JOIN wiki_records ON wiki = wiki_code AND _snapshot_fetched_at <= meta_dt
QUALIFY row_number() OVER (PARTITION BY _event_id ORDER BY _snapshot_fetched_at DESC) = 1
