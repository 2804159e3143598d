-- Every entry of every comparison chart.
-- uses: accepted_entries, comparison_coverage
SELECT comparison_id, dedup_ratio, compression_ratio, scenario, slot, entry_no, campaign_id, legend,
    color
FROM comparison_coverage JOIN accepted_entries USING (comparison_id)
WHERE is_shared
