-- uses: runs
SELECT campaign_id, sweep_id, target_iops,
    count(*) AS attempts,
    count(*) FILTER (iops IS NULL OR iops <= 0) AS failures,
    CASE
        WHEN failures = 0 THEN 'ok'
        WHEN failures < attempts THEN 'recovered'
        WHEN attempts >= coalesce(max(max_retry), 3) THEN 'exhausted'
        ELSE 'pending'
    END AS status,
    min(started_at) AS first_started_at,
    max(started_at) AS last_started_at
FROM runs LEFT JOIN campaigns USING (campaign_id)
GROUP BY campaign_id, sweep_id, target_iops
