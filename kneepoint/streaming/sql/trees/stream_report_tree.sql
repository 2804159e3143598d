-- uses: run_folders, file_figures, raw_runs
WITH candidate AS (
    SELECT *, 1 AS rank, 'reported' AS run_state FROM file_figures JOIN run_folders USING (folder)
    WHERE file_name = 'result.csv' AND row_no = 1
    UNION ALL BY NAME
    SELECT raw_runs.*, 2 AS rank,
        CASE WHEN totals.folder IS NULL THEN 'running' ELSE 'measured' END AS run_state
    FROM raw_runs LEFT JOIN parse_totals_files totals USING (campaign_id, folder)
),
winner AS (
    SELECT * FROM candidate QUALIFY rank = min(rank) OVER (PARTITION BY campaign_id, folder)
)
SELECT campaign_id, folder, run_state, dedup_ratio, compression_ratio, scenario, target_iops, stamp,
    iops, resp_time, storage_latency, mean_cpu, coalesce(node_values, 0)::INT AS node_values,
    coalesce(node_samples, 0)::BIGINT AS node_samples,
    coalesce(latency_samples, 0)::BIGINT AS latency_samples,
    iops IS NOT NULL AND target_iops <> 'max' AND stamp = max(stamp) FILTER (iops IS NOT NULL) OVER (
        PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario, target_iops) AS is_point
FROM winner
LEFT JOIN (SELECT campaign_id, folder, sum(samples) AS node_samples FROM node_stat_means GROUP BY ALL)
    USING (campaign_id, folder)
LEFT JOIN (SELECT campaign_id, folder, samples AS latency_samples FROM latency_breakdown_means)
    USING (campaign_id, folder)
