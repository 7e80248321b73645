-- uses: valid_events
SELECT
    wiki,
    (row_number() OVER (PARTITION BY wiki ORDER BY count(*) DESC, title))::INTEGER AS position,
    title,
    count(*) AS edit_count,
    count(DISTINCT "user") AS unique_editors,
    sum(length_new - length_old)::BIGINT AS net_content_change
FROM valid_events
WHERE type = 'edit'
GROUP BY wiki, title
QUALIFY position <= 10
