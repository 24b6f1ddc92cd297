-- The streams that have patterns waiting for the daily job.
SELECT
    stream_id,
    row_number() OVER (ORDER BY stream_id) AS rank,
    count(*) AS pending,
    count(*) OVER () AS total_streams
FROM unknown_patterns
WHERE status = 'UNPROCESSED'
GROUP BY stream_id
