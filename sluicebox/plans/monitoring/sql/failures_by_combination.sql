-- uses: silver_rejected_stream
SELECT
    _dq_failure_reasons,
    count(*) AS failure_count,
    (row_number() OVER (ORDER BY count(*) DESC, _dq_failure_reasons))::INTEGER AS position
FROM silver_rejected_stream
WHERE dt >= DATE '2024-01-24'
GROUP BY _dq_failure_reasons
