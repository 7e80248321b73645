-- The trial producer's rows, beside what its retyped columns convert to.
SELECT
    *,
    CASE WHEN regexp_full_match(id, ' *[+-]?\d+ *') THEN try_cast(id AS BIGINT) END AS fitted_id,
    CASE WHEN regexp_full_match("timestamp", ' *[+-]?\d+ *')
        THEN try_cast("timestamp" AS BIGINT) END AS fitted_timestamp,
    CASE lower(trim(bot, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS fitted_bot
FROM drifted_changes
