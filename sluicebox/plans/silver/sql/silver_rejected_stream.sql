-- uses: silver_staging
SELECT * FROM silver_staging WHERE _dq_failure_reasons <> ''
