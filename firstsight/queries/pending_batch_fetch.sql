-- The first 500 waiting patterns per stream and status, and how many stay behind.
SELECT
    pattern_id,
    stream_id,
    status,
    (row_number() OVER (PARTITION BY stream_id, status ORDER BY pattern_id))::INTEGER AS batch_pos,
    greatest(count(*) OVER (PARTITION BY stream_id, status) - 500, 0) AS overflow
FROM unknown_patterns
WHERE status IN ('UNPROCESSED', 'EMBEDDED')
QUALIFY batch_pos <= 500
