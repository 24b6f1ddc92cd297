-- The windows in which the fingerprinter's p99 reached ten seconds twice in a row.
WITH timed AS (
    SELECT DISTINCT invocation_id, environment, started_at, duration_ms
    FROM invocations
    WHERE handler = 'fingerprinter' AND isfinite(duration_ms)
), windows AS (
    SELECT
        environment,
        time_bucket(INTERVAL 5 MINUTE, started_at) AS window_start,
        count(*) AS runs,
        list(duration_ms ORDER BY duration_ms)[(99 * count(*) + 99) // 100] AS p99_ms
    FROM timed
    GROUP BY environment, window_start
)
SELECT later.*, earlier.p99_ms AS previous_p99_ms
FROM windows AS later JOIN windows AS earlier
    ON earlier.environment = later.environment
    AND earlier.window_start + INTERVAL 5 MINUTE = later.window_start
WHERE later.p99_ms >= 10000 AND earlier.p99_ms >= 10000
