-- Each suite's coverage of the required categories, and whether their samples collapse.
WITH required AS (
    SELECT
        suite_id,
        unnest(['vpc_flow', 'unauthorized', 'mimecast', 'api_error', 'timestamp_parse', 'dns',
                'ms_auth']) AS category
    FROM (SELECT DISTINCT suite_id FROM golden_samples)
)
SELECT
    suite_id,
    category,
    count(sample_id) AS samples,
    samples >= 2 AS covered,
    count(DISTINCT expected_fingerprint) AS fingerprints,
    (category = 'vpc_flow' AND fingerprints > 3) OR (category = 'unauthorized' AND fingerprints > 1)
        AS fragmented
FROM required LEFT JOIN golden_samples USING (suite_id, category)
GROUP BY suite_id, category
