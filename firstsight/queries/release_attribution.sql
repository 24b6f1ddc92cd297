-- Every log line with the deployment and release that were live when it arrived.
WITH winners AS (
    SELECT deployed_at, max(deploy_id) AS deploy_id, arg_max(release_id, deploy_id) AS release_id
    FROM deployments
    GROUP BY deployed_at
)
SELECT event_id, deploy_id, coalesce(release_id, 'unknown') AS release_id
FROM log_events ASOF LEFT JOIN winners ON ingested_at >= deployed_at
