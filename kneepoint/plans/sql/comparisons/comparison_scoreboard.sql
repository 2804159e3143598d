-- uses: chart_entries, peaks
WITH ratios AS (
    SELECT comparison_id, slot, iops, first(iops) OVER (chart ORDER BY slot) AS baseline
    FROM chart_entries JOIN peaks USING (campaign_id, dedup_ratio, compression_ratio, scenario)
    WINDOW chart AS (PARTITION BY comparison_id, dedup_ratio, compression_ratio, scenario)
    QUALIFY min(iops) OVER chart > 0
)
SELECT comparison_id, slot, campaign_id, legend,
    count(iops) AS conditions,
    count(*) FILTER (iops > baseline) AS wins,
    count(*) FILTER (iops < baseline) AS losses,
    geomean(iops / baseline) AS mean_ratio,
    min(iops / baseline) AS min_ratio,
    max(iops / baseline) AS max_ratio
FROM accepted_entries LEFT JOIN ratios USING (comparison_id, slot)
GROUP BY ALL
