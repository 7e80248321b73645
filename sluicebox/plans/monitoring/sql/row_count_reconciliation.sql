-- uses: ranked_deliveries
SELECT
    dt,
    count(*) AS input_rows,
    count(*) FILTER (_dq_failure_reasons <> '') AS rejected_rows,
    count(*) FILTER (_dq_failure_reasons = '' AND NOT is_first) AS duplicate_rows,
    count(*) FILTER (_dq_failure_reasons = '' AND is_first) AS valid_rows
FROM (
    SELECT *, place = min(place) OVER (PARTITION BY _event_id, _dq_failure_reasons) AS is_first
    FROM ranked_deliveries
)
GROUP BY dt
