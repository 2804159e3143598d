-- uses: parse_totals_files, parse_node_samples
WITH storage AS (
    SELECT campaign_id, folder, count(mean) AS nodes, sum(mean) AS storage_iops
    FROM (
        SELECT campaign_id, folder, node, avg(nullif(storage_iops, 0)) AS mean
        FROM parse_node_samples GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT campaign_id, folder, iops AS host_iops, coalesce(nodes, 0)::INT AS node_count, storage_iops,
    CASE WHEN iops > 0 THEN storage_iops / iops END AS iops_ratio,
    CASE
        WHEN NOT coalesce(succeeded, false) THEN 'no_host_load'
        WHEN storage_iops IS NULL THEN 'no_storage_data'
        WHEN iops_ratio > 1.1 THEN 'storage_higher'
        WHEN iops_ratio < 0.9 THEN 'storage_lower'
        ELSE 'agree'
    END AS verdict
FROM parse_totals_files FULL JOIN storage USING (campaign_id, folder)
