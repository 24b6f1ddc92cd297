-- The periods in which an environment's dead-letter queue was not empty, minute by minute.
WITH letters AS (
    SELECT DISTINCT
        invocation_id,
        environment,
        epoch_us(dead_letter.queued_at) AS queued,
        least(epoch_us(dead_letter.removed_at), queued + 14 * 86400000000) AS gone
    FROM invocations
    WHERE dead_letter.queued_at IS NOT NULL
), waiting AS (
    SELECT
        environment,
        unnest(range((queued + 59999999) // 60000000, (gone + 59999999) // 60000000)) AS tick
    FROM letters
), depths AS (
    SELECT
        environment,
        tick,
        count(*) AS depth,
        tick - row_number() OVER (PARTITION BY environment ORDER BY tick) AS island
    FROM waiting
    GROUP BY environment, tick
)
SELECT
    environment,
    to_timestamp(60 * min(tick)) AS alarm_start,
    to_timestamp(60 * max(tick) + 60) AS alarm_end,
    max(depth) AS peak_depth
FROM depths
GROUP BY environment, island
