-- The five-minute windows in which a handler failed five or more times.
SELECT
    environment,
    handler,
    time_bucket(INTERVAL 5 MINUTE, started_at) AS window_start,
    count(DISTINCT invocation_id) FILTER (failed) AS errors,
    count(DISTINCT invocation_id) AS runs
FROM invocations
WHERE qualifier = 'LIVE'
GROUP BY ALL
HAVING errors >= 5
