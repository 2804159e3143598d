-- uses: cutoffs, scenarios
SELECT dedup_ratio, compression_ratio, scenario,
    row_number() OVER (
        PARTITION BY dedup_ratio, compression_ratio, scenario
        ORDER BY round(median(cutoff_iops), 3) DESC, model_id)::INT AS place,
    model_id, model_name, count(*) AS curves, median(cutoff_iops) AS median_cutoff
FROM cutoffs
JOIN scenarios USING (scenario)
JOIN campaigns USING (campaign_id)
JOIN storage_models USING (model_id)
WHERE cutoff_ms = 2 AND cutoff_iops IS NOT NULL
GROUP BY dedup_ratio, compression_ratio, scenario, model_id, model_name
QUALIFY place <= 3
