-- uses: silver_staging
SELECT
    dimension,
    count(_dq_failure_reasons) AS failure_count,
    count(*) FILTER (_dq_failure_reasons = dimension) AS sole_count,
    100.0 * failure_count / nullif((SELECT count(*) FROM silver_staging), 0) AS failure_pct
FROM (SELECT unnest(['completeness', 'validity', 'accuracy', 'consistency']) AS dimension)
LEFT JOIN silver_staging ON contains(_dq_failure_reasons, dimension)
GROUP BY dimension
