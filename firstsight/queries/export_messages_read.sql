-- One row per message in the readable exported log files.
WITH files AS (
    SELECT export_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS entries
    FROM log_exports
), entries AS (
    SELECT export_id, generate_subscripts(entries, 1) - 1 AS entry_pos, unnest(entries) AS entry
    FROM files
    WHERE list_bool_and([json_type(entry) IS NOT DISTINCT FROM 'OBJECT' FOR entry IN entries])
), chosen AS (
    SELECT *, nullif(entry ->> '$."@message"', '') AS preferred, entry ->> '$.message' AS fallback
    FROM entries
)
SELECT
    export_id,
    entry_pos::INTEGER AS entry_pos,
    CASE WHEN preferred IS NULL THEN 'message' ELSE '@message' END AS source_key,
    regexp_replace(
        coalesce(preferred, fallback),
        '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS message
FROM chosen
WHERE coalesce(preferred, fallback) <> ''
