-- uses: valid_events
WITH events AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY "user", wiki) AS on_wiki,
        CASE WHEN type = 'edit' THEN length_new - length_old END AS growth
    FROM valid_events
    WHERE "user" IS NOT NULL
)
SELECT
    "user",
    count(*) AS event_count,
    count(*) FILTER (type = 'edit') AS edit_count,
    count(*) FILTER (type = 'new') AS created_count,
    count(*) FILTER (bot) AS bot_count,
    count(DISTINCT wiki) AS wiki_count,
    count(DISTINCT (wiki, title)) AS page_count,
    first(wiki ORDER BY on_wiki DESC, wiki) AS home_wiki,
    min(meta_dt) AS first_seen,
    max(meta_dt) AS last_seen,
    coalesce(sum(growth) FILTER (growth > 0), 0)::BIGINT AS bytes_added,
    coalesce(sum(-growth) FILTER (growth < 0), 0)::BIGINT AS bytes_removed
FROM events
GROUP BY "user"
