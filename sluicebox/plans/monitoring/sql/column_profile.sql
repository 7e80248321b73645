-- uses: flat_changes
WITH cells AS (
    SELECT
        regexp_replace(name, '^(meta|length)_', '\1.') AS column_name,
        name NOT IN ('id', 'bot', 'timestamp', 'meta_partition', 'meta_offset', 'length_old',
            'length_new', 'dt', 'hour') AS is_text,
        value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flat_changes)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (value = '') END AS empty_count,
    CASE WHEN is_text THEN max(length(value)) END AS max_length
FROM cells
GROUP BY column_name, is_text
