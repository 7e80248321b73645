-- uses: valid_events
WITH active AS (
    SELECT DISTINCT
        wiki, "user", date_trunc('week', meta_dt)::DATE AS week,
        date_trunc('week', min(meta_dt) OVER (PARTITION BY wiki, "user"))::DATE AS cohort_week
    FROM valid_events
    WHERE type IN ('edit', 'new') AND "user" IS NOT NULL AND NOT bot
), cohorts AS (
    SELECT wiki, cohort_week, count(DISTINCT "user") AS cohort_size FROM active GROUP BY ALL
)
SELECT
    wiki, cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(*) AS active_editors, cohort_size, 100.0 * count(*) / cohort_size AS retained_pct
FROM active JOIN cohorts USING (wiki, cohort_week)
GROUP BY wiki, cohort_week, week, cohort_size
