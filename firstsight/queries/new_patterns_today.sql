-- The patterns first seen on the latest UTC day, most common first.
SELECT
    fingerprint,
    row_number() OVER (ORDER BY occurrence_count DESC, first_seen, fingerprint) AS rank,
    first_seen,
    occurrence_count,
    release_id,
    sanitized_message,
    count(*) OVER () AS day_total
FROM known_fingerprints
WHERE (first_seen AT TIME ZONE 'UTC')::DATE
    = (SELECT (max(first_seen) AT TIME ZONE 'UTC')::DATE FROM known_fingerprints)
