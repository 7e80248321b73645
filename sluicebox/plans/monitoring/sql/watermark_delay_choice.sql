-- uses: hourly_arrivals
WITH delays AS (
    SELECT unnest([600, 3600, 7200, 21600, 86400]) AS delay_seconds
), events AS (
    SELECT
        delay_seconds, count(*) AS copies,
        count(*) FILTER (meta_dt <= high_mark - to_seconds(delay_seconds)) AS dropped
    FROM (SELECT *, unnest((SELECT list(delay_seconds) FROM delays)) AS delay_seconds
        FROM hourly_arrivals)
    GROUP BY delay_seconds, _event_id
)
SELECT
    delay_seconds,
    coalesce(sum(copies), 0)::BIGINT AS considered_rows,
    coalesce(sum(dropped), 0)::BIGINT AS dropped_rows,
    count(*) FILTER (dropped = copies) AS lost_events,
    100 * sum(dropped) / sum(copies) AS dropped_pct
FROM delays LEFT JOIN events USING (delay_seconds)
GROUP BY delay_seconds
