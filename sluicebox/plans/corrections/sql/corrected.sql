-- The landed events after all corrections.
-- uses: winning_corrections
SELECT * FROM recent_changes ANTI JOIN winning_corrections USING (_event_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_op, committed_at) FROM winning_corrections WHERE change_op <> 'delete'
