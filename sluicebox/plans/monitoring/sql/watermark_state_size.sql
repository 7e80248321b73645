-- uses: hourly_arrivals
WITH RECURSIVE arrivals AS (
    SELECT *, to_seconds(delay_seconds) AS delay, high_mark - delay AS mark
    FROM (SELECT *, unnest([600, 3600, 7200, 21600, 86400]) AS delay_seconds FROM hourly_arrivals)
), offers AS (
    SELECT delay_seconds, _event_id, arrival_hour, mark, min(meta_dt + delay) AS expires
    FROM arrivals
    WHERE mark IS NULL OR meta_dt > mark
    GROUP BY ALL
), written AS (
    SELECT
        delay_seconds, _event_id, min(arrival_hour) AS at_hour,
        min_by(expires, arrival_hour) AS ends
    FROM offers
    GROUP BY ALL
    UNION ALL
    SELECT delay_seconds, _event_id, min(arrival_hour), min_by(expires, arrival_hour)
    FROM written JOIN offers USING (delay_seconds, _event_id)
    WHERE ends <= mark
    GROUP BY ALL
), runs AS (
    SELECT DISTINCT
        delay_seconds, arrival_hour,
        max(meta_dt - delay) OVER (PARTITION BY delay_seconds ORDER BY arrival_hour) AS mark_after
    FROM arrivals
)
SELECT delay_seconds, count(*) AS peak_ids, arrival_hour AS peak_at
FROM runs JOIN written USING (delay_seconds)
WHERE at_hour <= arrival_hour AND ends > mark_after
GROUP BY delay_seconds, arrival_hour
QUALIFY row_number() OVER (PARTITION BY delay_seconds ORDER BY peak_ids DESC, peak_at) = 1
