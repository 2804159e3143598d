-- uses: points, ingest_result_tree
WITH incoming AS (
    SELECT * FROM ingest_result_tree
    WHERE iops IS NOT NULL AND target_iops <> 'max'
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario, target_iops
        ORDER BY started_at DESC) = 1
)
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, target_iops,
    CASE
        WHEN s.started_at IS NULL THEN 'inserted'
        WHEN i.started_at IS NULL THEN 'kept'
        WHEN i.started_at > s.started_at THEN 'updated'
        ELSE 'stale'
    END AS outcome,
    greatest(s.started_at, i.started_at) AS started_at,
    CASE WHEN outcome IN ('inserted', 'updated') THEN i.iops ELSE s.iops END AS iops,
    CASE WHEN outcome IN ('inserted', 'updated') THEN i.resp_time ELSE s.resp_time END AS resp_time
FROM points s
FULL JOIN incoming i USING (campaign_id, dedup_ratio, compression_ratio, scenario, target_iops)
