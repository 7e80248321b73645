-- uses: flat_changes
WITH steps AS (
    SELECT
        meta_topic, meta_partition, meta_offset,
        lag(meta_offset) OVER (
            PARTITION BY meta_topic, meta_partition ORDER BY meta_offset
        ) AS below
    FROM flat_changes
    WHERE meta_topic IS NOT NULL AND meta_partition IS NOT NULL AND meta_offset IS NOT NULL
)
SELECT
    meta_topic, meta_partition, below + 1 AS gap_start, meta_offset - 1 AS gap_end,
    meta_offset - below - 1 AS missing_count
FROM steps
WHERE meta_offset - below > 1
