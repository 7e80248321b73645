-- uses: valid_events, wiki_dimension_current
WITH described AS (
    SELECT
        valid_events.*,
        coalesce(project_type, 'unknown') AS project_type,
        coalesce(language_name, 'unknown') AS language_name
    FROM valid_events LEFT JOIN wiki_dimension_current ON wiki = wiki_code
    WHERE type = 'edit'
)
SELECT
    CASE grouping(project_type, language_name) WHEN 0 THEN 'language' WHEN 1 THEN 'project'
        ELSE 'total' END AS level,
    project_type, language_name,
    count(*) AS total_edits,
    count(*) FILTER (bot) AS bot_edits,
    count(DISTINCT wiki) AS wiki_count,
    count(DISTINCT "user") AS unique_editors,
    sum(length_new - length_old)::BIGINT AS net_content_change
FROM described
GROUP BY ROLLUP (project_type, language_name)
