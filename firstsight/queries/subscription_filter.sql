-- The JSON log lines that the error subscription would deliver.
WITH lines AS (
    SELECT event_id, log_group, CASE WHEN json_valid(message) THEN message::JSON END AS line
    FROM log_events
)
SELECT event_id, coalesce(log_group, '') AS log_group, line ->> '$.message' AS error_text
FROM lines
WHERE json_type(line, '$.message') = 'VARCHAR'
    AND contains(error_text, 'ERROR')
    AND NOT contains(error_text, 'Unable to upload to API')
    AND NOT contains(error_text, 'friendly_reason:')
