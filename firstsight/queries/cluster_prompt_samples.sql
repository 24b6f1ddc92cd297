-- Each stored cluster's members, and the sample text from which a model writes its rule.
SELECT
    stream_id,
    cluster_id,
    count(*) AS members,
    list(pattern_id ORDER BY pattern_id) AS member_ids,
    array_to_string(
        list('- ' || left(coalesce(nullif(sanitized_message, ''), message, ''), 200)
             ORDER BY pattern_id)[1:10],
        chr(10)) AS sample_text
FROM unknown_patterns
WHERE cluster_id IS NOT NULL
GROUP BY stream_id, cluster_id
