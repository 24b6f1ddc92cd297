-- The five-minute windows in which more than 5% of a handler's live runs failed.
SELECT
    environment,
    handler,
    time_bucket(INTERVAL 5 MINUTE, started_at) AS window_start,
    count(DISTINCT invocation_id) AS runs,
    count(DISTINCT invocation_id) FILTER (failed) AS errors,
    100 * errors / runs AS error_percent
FROM invocations
WHERE qualifier = 'LIVE'
GROUP BY environment, handler, window_start
HAVING 100 * errors > 5 * runs
