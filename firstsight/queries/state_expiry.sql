-- The fingerprints whose time to live outlasts the latest sighting in the state.
SELECT fingerprint, last_seen, occurrence_count, ttl
FROM known_fingerprints
WHERE ttl IS NULL
    OR ttl::HUGEINT * 1000000 > (SELECT epoch_us(max(last_seen)) FROM known_fingerprints)
