-- uses: peaks
SELECT *, max_iops / previous_max_iops AS iops_ratio, iops_ratio < 0.9 AS regressed
FROM (
    SELECT campaign_id, dedup_ratio, compression_ratio, scenario, model_id, iops AS max_iops,
        lag(campaign_id) OVER history AS previous_campaign_id,
        lag(iops) OVER history AS previous_max_iops
    FROM peaks JOIN campaigns USING (campaign_id)
    WHERE iops > 0 AND model_id IS NOT NULL
    WINDOW history AS (
        PARTITION BY model_id, dedup_ratio, compression_ratio, scenario
        ORDER BY created_at, campaign_id)
)
WHERE previous_campaign_id IS NOT NULL
