-- uses: peaks
WITH parts AS (
    SELECT *,
        [breakdown.network_latency, breakdown.cluster_latency, breakdown.data_latency,
        breakdown.disk_latency, breakdown.qos_max, breakdown.qos_min, breakdown.nvram_latency,
        breakdown.cloud_latency, breakdown.flexcache_latency, breakdown.sm_sync_latency,
        breakdown.va_latency, breakdown.av_scan_latency] AS latencies,
        ['network_latency', 'cluster_latency', 'data_latency', 'disk_latency', 'qos_max',
        'qos_min', 'nvram_latency', 'cloud_latency', 'flexcache_latency', 'sm_sync_latency',
        'va_latency', 'av_scan_latency'] AS names,
        CASE WHEN list_max(latencies) > 0 THEN list_max(latencies) END AS top_latency,
        [n.cpu FOR n IN nodes] AS cpus
    FROM peaks
)
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, run_id,
    CASE WHEN top_latency > 0
        THEN names[list_position(latencies, top_latency)] END AS top_component,
    top_latency,
    top_latency / nullif(breakdown.storage_latency, 0) AS top_share,
    CASE WHEN list_max(cpus) IS NOT NULL
        THEN nodes[list_position(cpus, list_max(cpus))].node END AS busiest_node,
    list_max(cpus) AS busiest_cpu
FROM parts
