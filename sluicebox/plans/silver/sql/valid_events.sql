-- The first accepted delivery of every event.
-- uses: ranked_deliveries
SELECT * EXCLUDE (_dq_failure_reasons, place)
FROM ranked_deliveries
WHERE _dq_failure_reasons = ''
QUALIFY place = min(place) OVER (PARTITION BY _event_id)
