-- uses: run_folders, parse_totals_files, latency_breakdown_means, node_stat_means
WITH clustered AS (SELECT campaign_id FROM campaigns WHERE lower(storage_type) = 'clustered'),
nodes AS (
    SELECT campaign_id, folder, count(*) AS node_count, avg(cpu) AS mean_cpu,
        sum(storage_iops) AS total_storage_iops
    FROM node_stat_means JOIN clustered USING (campaign_id) GROUP BY ALL
),
latencies AS (SELECT * FROM latency_breakdown_means JOIN clustered USING (campaign_id))
SELECT campaign_id, folder, dedup_ratio, compression_ratio, scenario, target_iops, stamp,
    totals.* EXCLUDE (campaign_id, folder, field_count, succeeded),
    latencies.* EXCLUDE (campaign_id, folder, samples, active_samples),
    coalesce(node_count, 0)::INT AS node_count, mean_cpu, total_storage_iops
FROM (
    SELECT campaign_id, folder FROM parse_totals_files
    UNION SELECT campaign_id, folder FROM node_log_lines
    UNION SELECT campaign_id, folder FROM latency_log_lines
)
JOIN run_folders USING (folder)
LEFT JOIN parse_totals_files totals USING (campaign_id, folder)
LEFT JOIN latencies USING (campaign_id, folder)
LEFT JOIN nodes USING (campaign_id, folder)
