WITH texts AS (
    SELECT
        column_name, spelling,
        -- In pieces, because nfc_normalize stops at a NUL.
        array_to_string([nfc_normalize(p) FOR p IN split(spelling, chr(0))], chr(0)) AS normalized
    FROM (SELECT title, "user" FROM recent_changes)
    UNPIVOT (spelling FOR column_name IN (title, "user"))
)
SELECT
    column_name, normalized,
    count(DISTINCT spelling) AS spellings,
    count(*) AS row_count,
    count(*) FILTER (spelling <> normalized) AS changed_rows
FROM texts
GROUP BY column_name, normalized
HAVING changed_rows > 0
