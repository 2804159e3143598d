-- uses: runs
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, target_iops,
    count(*) AS measurements,
    list(resp_time ORDER BY started_at, run_id)[-1] AS latest_resp_time,
    list(resp_time ORDER BY started_at, run_id)[-2] AS previous_resp_time,
    latest_resp_time / previous_resp_time AS drift_ratio,
    min(resp_time) AS min_resp_time,
    median(resp_time) AS median_resp_time,
    max(resp_time) AS max_resp_time
FROM runs
WHERE iops > 0 AND resp_time > 0 AND target_iops <> 'max'
GROUP BY campaign_id, dedup_ratio, compression_ratio, scenario, target_iops
HAVING count(*) > 1
