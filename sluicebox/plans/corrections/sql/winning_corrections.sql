-- The newest usable correction of each event.
SELECT *
FROM bronze_corrections
WHERE _event_id IS NOT NULL AND change_op IN ('insert', 'update', 'delete')
QUALIFY row_number() OVER (PARTITION BY _event_id ORDER BY change_seq DESC) = 1
