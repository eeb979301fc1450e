SELECT 'staging' AS layer, * FROM staging_quality_checks
UNION ALL
SELECT 'dimensions', * FROM dimension_quality_checks
UNION ALL
SELECT 'facts', * FROM fact_quality_checks
