-- uses: wiki_dimension_current, snapshot_records
WITH refreshed AS (
    SELECT *
    FROM snapshot_records
    QUALIFY row_number() OVER (
        PARTITION BY wiki_code
        ORDER BY _snapshot_fetched_at DESC NULLS LAST, is_closed DESC NULLS LAST,
            language_name DESC NULLS LAST, project_type DESC NULLS LAST
    ) = 1
)
SELECT
    coalesce(o.wiki_code, n.wiki_code) AS wiki_code,
    CASE WHEN o.wiki_code IS NULL THEN 'insert' WHEN n.wiki_code IS NULL THEN 'delete'
        ELSE 'update' END AS change_op,
    o.language_name AS old_language_name, n.language_name AS new_language_name,
    o.project_type AS old_project_type, n.project_type AS new_project_type,
    o.is_closed AS old_is_closed, n.is_closed AS new_is_closed
FROM wiki_dimension_current AS o FULL JOIN refreshed AS n ON o.wiki_code = n.wiki_code
WHERE (o.wiki_code, o.language_name, o.project_type, o.is_closed)
    IS DISTINCT FROM (n.wiki_code, n.language_name, n.project_type, n.is_closed)
