-- How many events each exclusion phrase silenced while its deployment was in force.
WITH spans AS (
    SELECT *, lead(deployed_at, 1, 'infinity') OVER (ORDER BY deployed_at, deploy_id) AS replaced_at
    FROM deployments
), phrases AS (
    SELECT DISTINCT
        deploy_id,
        lower(regexp_replace(
            piece, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS phrase
    FROM deployments, unnest(string_split(exclude_patterns, ',')) AS pieces(piece)
    WHERE phrase <> ''
), seen AS MATERIALIZED (
    SELECT row_number() OVER () AS line, deploy_id, lower(message) AS text
    FROM log_events JOIN spans ON ingested_at >= deployed_at AND ingested_at < replaced_at
    WHERE message <> ''
), trials AS (
    SELECT
        deploy_id, phrase, line,
        contains(text, phrase) AS hit,
        count(*) FILTER (contains(text, phrase)) OVER (PARTITION BY line) AS hits
    FROM phrases LEFT JOIN seen USING (deploy_id)
)
SELECT
    deploy_id,
    phrase,
    count(line) AS events_seen,
    count(*) FILTER (hit) AS matched,
    count(*) FILTER (hit AND hits = 1) AS matched_alone
FROM trials
GROUP BY deploy_id, phrase
