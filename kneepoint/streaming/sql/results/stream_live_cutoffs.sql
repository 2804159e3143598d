-- uses: summaries
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, points,
    cutoff_1ms, cutoff_2ms, cutoff_3ms, cutoff_4ms, max_iops, latency_at_max_iops
FROM summaries
