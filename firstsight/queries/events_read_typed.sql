-- The log lines that have a message, with real timestamps.
SELECT
    event_id,
    coalesce(log_group, '') AS log_group,
    coalesce(log_stream, '') AS log_stream,
    CASE WHEN event_ms BETWEEN 0 AND 253402300799999 THEN make_timestamptz(event_ms * 1000) END
        AS event_time,
    replace(strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        || '+00:00' AS ingested_iso,
    message
FROM log_events
WHERE message <> ''
