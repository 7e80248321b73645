-- uses: valid_events
SELECT
    wiki, dt,
    count(*) AS total_edits,
    count(DISTINCT "user") AS unique_editors,
    sum(length_new - length_old)::BIGINT AS net_content_change
FROM valid_events
WHERE type = 'edit'
GROUP BY wiki, dt
