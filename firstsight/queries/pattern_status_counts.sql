-- Each stream's progress through the pattern lifecycle.
WITH words AS (
    SELECT *, regexp_extract_all(hex(embedding), '.{8}') AS words FROM unknown_patterns
), checked AS (
    SELECT
        *,
        octet_length(embedding) % 4 = 0 AND list_bool_and(
            [isfinite(unhex(w[7:8] || w[5:6] || w[3:4] || w[1:2])::BIT::FLOAT) FOR w IN words]
        ) AS usable
    FROM words
)
SELECT
    stream_id,
    count(*) FILTER (status = 'UNPROCESSED') AS unprocessed,
    count(*) FILTER (status = 'EMBEDDED') AS embedded,
    count(*) FILTER (status = 'PROCESSED') AS processed,
    count(*) - unprocessed - embedded - processed AS other_status,
    count(*) FILTER (status = 'EMBEDDED' AND usable IS NOT TRUE) AS stuck,
    count(DISTINCT cluster_id) AS clusters,
    min(captured_at) FILTER (status IN ('UNPROCESSED', 'EMBEDDED')) AS oldest_waiting
FROM checked
GROUP BY stream_id
