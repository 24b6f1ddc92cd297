-- The rule that each raw model reply proposes.
WITH settings AS (
    SELECT *, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$' AS edges FROM rule_replies
), unwrapped AS (
    SELECT
        reply_id,
        regexp_replace(regexp_replace(reply, edges, '', 'g'), '^(```json)?(```)?', '') AS opened,
        regexp_replace(regexp_replace(opened, '```$', ''), edges, '', 'g') AS text
    FROM settings
), objects AS (
    SELECT reply_id, CASE WHEN json_valid(text) AND text LIKE '{%' THEN text::JSON END AS rule
    FROM unwrapped
)
SELECT
    reply_id,
    rule IS NOT NULL AS parsed,
    CASE json_type(rule, '$.rule_name') WHEN 'VARCHAR' THEN rule ->> '$.rule_name' END AS rule_name,
    CASE json_type(rule, '$.pattern') WHEN 'VARCHAR' THEN rule ->> '$.pattern' END AS pattern,
    CASE json_type(rule, '$.replacement') WHEN 'VARCHAR' THEN rule ->> '$.replacement' END
        AS replacement,
    CASE WHEN json_type(rule, '$.flags') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(rule ->> '$.flags' AS INTEGER) END AS flags
FROM objects
