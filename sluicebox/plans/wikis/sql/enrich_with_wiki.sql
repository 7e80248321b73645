-- uses: valid_events, wiki_dimension_current
SELECT
    _event_id, wiki, type, title, dt, language_name, project_type, is_closed,
    wiki_code IS NOT NULL AS wiki_listed
FROM valid_events LEFT JOIN wiki_dimension_current ON wiki = wiki_code
