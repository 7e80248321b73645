-- Plausible epochs run from 2001-01-01 to five minutes after the clock.
SELECT
    dt AS old_dt, hour AS old_hour,
    DATE '1970-01-01' + ("timestamp" // 86400)::INT AS new_dt,
    ("timestamp" // 3600 % 24)::INT AS new_hour,
    count(*) AS row_count
FROM (FROM recent_changes WHERE "timestamp" BETWEEN 978307200 AND 1706659200 + 300)
WHERE dt - DATE '1970-01-01' IS DISTINCT FROM "timestamp" // 86400
    OR hour IS DISTINCT FROM "timestamp" // 3600 % 24
GROUP BY ALL
