-- The raw rows that need mending, mended.
WITH dated AS (
    SELECT
        *,
        timezone('UTC', try_cast(meta.dt AS TIMESTAMPTZ))::DATE AS published,
        [
            s FOR s IN ["timestamp", "timestamp" // 1000, "timestamp" // 1000000]
            IF floor(s / 86400) = published - DATE '1970-01-01'
        ][1] AS seconds
    FROM recent_changes
), proposed AS (
    SELECT
        *,
        if(lower(trim(type, ' ')) IN ('edit', 'new', 'log', 'categorize'),
            lower(trim(type, ' ')), type) AS new_type,
        regexp_replace(title, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS new_title,
        coalesce(seconds, "timestamp") AS new_timestamp,
        if(seconds IS NULL OR dt IS NULL, dt, published) AS new_dt
    FROM dated
)
SELECT
    * REPLACE (new_type AS type, new_title AS title, new_timestamp AS "timestamp", new_dt AS dt),
    concat_ws(',',
        CASE WHEN new_type <> type THEN 'type' END,
        CASE WHEN new_title <> title THEN 'title' END,
        CASE WHEN new_timestamp <> "timestamp" THEN 'timestamp' END,
        CASE WHEN new_dt <> dt THEN 'dt' END
    ) AS mended_columns
FROM proposed
WHERE mended_columns <> ''
