-- The stored fingerprints that never reached the mining queue.
SELECT fingerprint, first_seen, occurrence_count, release_id
FROM known_fingerprints AS known
WHERE NOT EXISTS (FROM unknown_patterns WHERE sanitized_message = known.sanitized_message)
    AND NOT EXISTS (FROM unknown_patterns WHERE message = known.sample_message)
