-- uses: wiki_records
SELECT *
FROM wiki_records
QUALIFY row_number() OVER (PARTITION BY wiki_code ORDER BY _snapshot_fetched_at DESC NULLS LAST) = 1
