-- uses: chart_entries, cutoffs
SELECT comparison_id, dedup_ratio, compression_ratio, scenario, slot, cutoff_ms,
    campaign_id, legend, cutoff_iops,
    cutoff_iops / nullif(first_value(cutoff_iops) OVER (
        PARTITION BY comparison_id, dedup_ratio, compression_ratio, scenario, cutoff_ms
        ORDER BY slot), 0) AS ratio_to_baseline
FROM chart_entries JOIN cutoffs USING (campaign_id, dedup_ratio, compression_ratio, scenario)
