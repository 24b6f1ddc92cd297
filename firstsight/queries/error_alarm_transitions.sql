-- The notifications sent when a handler's error alarm goes off and when it clears.
WITH counts AS (
    SELECT
        environment,
        handler,
        time_bucket(INTERVAL 5 MINUTE, started_at) + INTERVAL 5 MINUTE AS changed_at,
        count(DISTINCT invocation_id) AS failures
    FROM invocations
    WHERE failed AND qualifier = 'LIVE'
    GROUP BY ALL
), shifted AS (
    SELECT environment, handler, changed_at + INTERVAL 5 MINUTE AS changed_at, failures AS earlier
    FROM counts
)
SELECT
    environment,
    handler,
    changed_at,
    CASE WHEN failures >= 5 THEN 'ALARM' ELSE 'OK' END AS state,
    coalesce(failures, 0) AS errors
FROM counts FULL JOIN shifted USING (environment, handler, changed_at)
WHERE (coalesce(failures, 0) >= 5) <> (coalesce(earlier, 0) >= 5)
