-- uses: valid_events, wiki_dimension_current
SELECT
    coalesce(wiki, wiki_code) AS wiki,
    CASE
        WHEN wiki_code IS NULL THEN 'unlisted'
        WHEN is_closed THEN if(count(_event_id) > 0, 'closed_active', 'closed')
        ELSE if(count(_event_id) > 0, 'active', 'silent')
    END AS status,
    count(_event_id) AS event_count,
    max(meta_dt) AS last_meta_dt
FROM valid_events FULL JOIN wiki_dimension_current ON wiki = wiki_code
GROUP BY valid_events.wiki, wiki_code, is_closed
