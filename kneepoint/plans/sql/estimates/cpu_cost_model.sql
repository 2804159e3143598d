-- uses: parse_node_samples, run_folders
SELECT model_id, scenario, count(*) AS samples,
    regr_intercept(cpu, storage_iops / 1000) AS base_cpu,
    regr_slope(cpu, storage_iops / 1000) AS cpu_per_kiops,
    corr(cpu, storage_iops / 1000) ** 2 AS r_squared,
    CASE WHEN cpu_per_kiops > 1e-9
        THEN (100 - base_cpu) / cpu_per_kiops * 1000 END AS iops_at_full_cpu
FROM parse_node_samples JOIN run_folders USING (folder) JOIN campaigns USING (campaign_id)
WHERE storage_iops > 0 AND cpu IS NOT NULL AND model_id IS NOT NULL
GROUP BY model_id, scenario
HAVING count(DISTINCT storage_iops) > 1 AND count(DISTINCT cpu) > 1
