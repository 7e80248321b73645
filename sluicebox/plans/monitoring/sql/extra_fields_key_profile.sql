WITH parsed AS (
    SELECT
        _schema_version, dt,
        CASE WHEN json_valid(_extra_fields) THEN
            CASE WHEN json_type(_extra_fields) = 'OBJECT' THEN _extra_fields::JSON END
        END AS extra
    FROM recent_changes
    WHERE _extra_fields IS NOT NULL
), fields AS (
    SELECT *, unnest(coalesce(json_keys(extra), [NULL])) AS field FROM parsed
)
SELECT
    _schema_version, field,
    count(*) AS row_count,
    count(*) FILTER (json_type(extra, '/' || field) = 'NULL') AS null_values,
    min(dt) AS first_dt,
    max(dt) AS last_dt
FROM fields
GROUP BY _schema_version, field
