-- uses: silver_rejected_stream, corrected, silver_rejected_stream(corrected)
SELECT change_op, _event_id, wiki, title, dt, _dq_failure_reasons
FROM (
    SELECT 'delete' AS change_op, *
    FROM (FROM silver_rejected_stream EXCEPT ALL FROM silver_rejected_stream_of_corrected)
    UNION ALL
    SELECT 'insert', *
    FROM (FROM silver_rejected_stream_of_corrected EXCEPT ALL FROM silver_rejected_stream)
)
