-- uses: valid_events
WITH active AS (
    SELECT DISTINCT wiki, "user", dt, min(dt) OVER (PARTITION BY wiki, "user") AS first_dt
    FROM valid_events
    WHERE type = 'edit' AND "user" IS NOT NULL AND dt IS NOT NULL
)
SELECT
    d.wiki, d.dt,
    count(*) FILTER (a.dt = d.dt) AS daily_editors,
    count(DISTINCT a."user") AS weekly_editors,
    count(*) FILTER (a.first_dt = d.dt) AS first_time_editors
FROM (SELECT DISTINCT wiki, dt FROM active) AS d
JOIN active AS a ON a.wiki = d.wiki AND a.dt BETWEEN d.dt - 6 AND d.dt
GROUP BY d.wiki, d.dt
