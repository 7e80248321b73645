-- uses: hourly_arrivals
SELECT
    _event_id, wiki, meta_dt, arrival_hour,
    high_mark - INTERVAL 2 HOUR AS watermark,
    bool_and(coalesce(meta_dt <= watermark, false)) OVER (PARTITION BY _event_id) AS event_lost
FROM hourly_arrivals
QUALIFY meta_dt <= watermark
