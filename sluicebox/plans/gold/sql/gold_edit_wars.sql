-- uses: gold_edit_reverts, valid_events
WITH reverts AS (
    SELECT
        v.wiki, v.title, v.meta_dt,
        v.meta_dt > INTERVAL 24 HOUR + lag(v.meta_dt) OVER (
            PARTITION BY v.wiki, v.title ORDER BY v.meta_dt
        ) AS after_truce
    FROM gold_edit_reverts AS r JOIN valid_events AS v ON v._event_id = r.revert_event_id
), numbered AS (
    SELECT *, count(*) FILTER (after_truce) OVER (PARTITION BY wiki, title ORDER BY meta_dt) AS war
    FROM reverts
)
SELECT wiki, title, min(meta_dt) AS war_start, max(meta_dt) AS war_end, count(*) AS revert_count
FROM numbered
GROUP BY wiki, title, war
HAVING count(*) >= 3
