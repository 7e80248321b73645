-- One record per wiki and snapshot time.
SELECT * REPLACE (timezone('UTC', _snapshot_fetched_at) AS _snapshot_fetched_at)
FROM wiki_reference
QUALIFY row_number() OVER (
    PARTITION BY wiki_code, _snapshot_fetched_at
    ORDER BY is_closed DESC NULLS LAST, language_name DESC NULLS LAST, project_type DESC NULLS LAST
) = 1
