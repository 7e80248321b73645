-- The valid events, with their extra fields as `extra` if those are a JSON object.
-- uses: valid_events
SELECT
    *,
    CASE WHEN json_valid(_extra_fields) THEN
        CASE WHEN json_type(_extra_fields) = 'OBJECT' THEN _extra_fields::JSON END
    END AS extra
FROM valid_events
