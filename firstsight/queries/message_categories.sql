-- The source category of every exported message.
WITH files AS (
    SELECT export_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS entries
    FROM log_exports
), entries AS (
    SELECT export_id, generate_subscripts(entries, 1) - 1 AS entry_pos, unnest(entries) AS entry
    FROM files
    WHERE list_bool_and([json_type(entry) IS NOT DISTINCT FROM 'OBJECT' FOR entry IN entries])
), messages AS (
    SELECT *, lower(coalesce(nullif(entry ->> '$."@message"', ''), entry ->> '$.message')) AS text
    FROM entries
)
SELECT
    export_id,
    entry_pos::INTEGER AS entry_pos,
    CASE
        WHEN contains(text, 'aws_cloudwatch_vpcflow') THEN 'vpc_flow'
        WHEN contains(text, 'unauthorized') AND contains(text, 'exception') THEN 'unauthorized'
        WHEN contains(text, 'mimecast') THEN 'mimecast'
        WHEN contains(text, 'unable to get timestamp') THEN 'timestamp_parse'
        WHEN regexp_matches(text, 'questionname|ms_dns') THEN 'dns'
        WHEN contains(text, 'mssql') THEN 'mssql'
        WHEN regexp_matches(text, 'ms_azure_ad|microsoft-windows-security|aadsts') THEN 'ms_auth'
        WHEN contains(text, 'cloudint.api') AND contains(text, 'generic error') THEN 'api_error'
        WHEN regexp_matches(text, 'cloudint\.(o365|ms_graph|duo)') THEN 'o365'
        WHEN contains(text, 'helix') THEN 'generic'
        ELSE 'other'
    END AS category
FROM messages
WHERE text <> ''
