-- Whether each deployment's first five minutes in production call for a rollback.
WITH canaries AS (
    SELECT DISTINCT invocation_id, started_at, qualifier, failed, duration_ms
    FROM invocations
    WHERE environment = 'prod' AND handler = 'fingerprinter'
), measured AS (
    SELECT
        deploy_id,
        release_id,
        count(invocation_id) AS runs,
        count(*) FILTER (failed AND qualifier = 'LIVE') AS errors,
        list(duration_ms ORDER BY duration_ms) FILTER (isfinite(duration_ms)) AS durations
    FROM deployments LEFT JOIN canaries
        ON started_at >= deployed_at AND started_at < deployed_at + INTERVAL 5 MINUTE
    GROUP BY deploy_id, release_id
)
SELECT
    deploy_id,
    release_id,
    runs,
    errors,
    durations[(99 * len(durations) + 99) // 100] AS p99_ms,
    (errors >= 5 OR p99_ms >= 10000) IS TRUE AS roll_back
FROM measured
