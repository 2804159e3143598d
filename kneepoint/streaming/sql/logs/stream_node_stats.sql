-- uses: parse_node_samples
SELECT campaign_id, folder, node, date_trunc('minute', logged_at) AS minute_start,
    count(*) AS active_samples,
    avg(cpu) AS cpu,
    avg(storage_iops) AS storage_iops,
    avg(cache_hit) AS cache_hit,
    avg(disk_util) AS disk_util,
    max(cpu) AS max_cpu
FROM parse_node_samples
WHERE storage_iops IS DISTINCT FROM 0
GROUP BY ALL
