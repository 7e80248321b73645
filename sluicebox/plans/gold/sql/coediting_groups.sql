-- uses: valid_events
WITH RECURSIVE authorship AS (
    SELECT DISTINCT wiki, "user", min("user") OVER (PARTITION BY wiki, title) AS first_author
    FROM valid_events
    WHERE type IN ('edit', 'new') AND "user" IS NOT NULL AND NOT bot
), links AS (
    SELECT wiki, "user", first_author AS partner FROM authorship
    UNION
    SELECT wiki, first_author, "user" FROM authorship
), reached AS (
    SELECT wiki, "user", "user" AS origin FROM links GROUP BY ALL HAVING "user" <= min(partner)
    UNION
    SELECT wiki, partner, origin FROM reached JOIN links USING (wiki, "user") WHERE origin < partner
)
SELECT
    wiki, "user", min(origin) AS group_label,
    count(*) OVER (PARTITION BY wiki, min(origin)) AS group_size
FROM reached
GROUP BY wiki, "user"
