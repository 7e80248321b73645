-- uses: ranked_deliveries, valid_events
SELECT
    _event_id,
    count(*) OVER event AS released_rows,
    CASE WHEN _event_id IN (SELECT _event_id FROM valid_events) THEN 'already_valid'
        ELSE 'inserted' END AS outcome,
    wiki, title, "user", meta_dt, _ingested_at
FROM ranked_deliveries
WHERE type = 'external' AND _dq_failure_reasons = 'validity'
    AND NOT regexp_matches(title, '[\x00-\x08\x0B\x0C\x0E-\x1F]')
WINDOW event AS (PARTITION BY _event_id)
QUALIFY place = min(place) OVER event
