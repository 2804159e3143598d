-- uses: summaries
SELECT s.campaign_id, s.dedup_ratio, s.compression_ratio, s.scenario, s.max_iops, s.cutoff_2ms,
    s.max_iops / nullif(base.max_iops, 0) AS max_iops_ratio,
    s.cutoff_2ms / nullif(base.cutoff_2ms, 0) AS cutoff_ratio
FROM summaries s
LEFT JOIN summaries base ON base.campaign_id = s.campaign_id AND base.scenario = s.scenario
    AND base.dedup_ratio = 1 AND base.compression_ratio = 1
WHERE s.dedup_ratio <> 1 OR s.compression_ratio <> 1
