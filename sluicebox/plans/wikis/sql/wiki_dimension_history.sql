-- uses: wiki_records
WITH numbered AS (
    SELECT
        *,
        row_number() OVER wiki AS position,
        count(*) OVER (PARTITION BY wiki_code) AS records,
        lag((language_name, project_type, is_closed)) OVER wiki AS before
    FROM wiki_records
    WHERE _snapshot_fetched_at IS NOT NULL
    WINDOW wiki AS (PARTITION BY wiki_code ORDER BY _snapshot_fetched_at)
)
SELECT
    wiki_code, (row_number() OVER wiki)::INTEGER AS version, language_name, project_type, is_closed,
    _snapshot_fetched_at AS valid_from,
    lead(_snapshot_fetched_at) OVER wiki AS valid_to,
    coalesce(lead(position) OVER wiki, records + 1) - position AS snapshot_count
FROM numbered
WHERE before IS DISTINCT FROM (language_name, project_type, is_closed)
WINDOW wiki AS (PARTITION BY wiki_code ORDER BY position)
