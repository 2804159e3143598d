-- uses: parse_node_samples
SELECT campaign_id, folder, node,
    count(*) AS samples,
    count(*) FILTER (storage_iops IS DISTINCT FROM 0) AS active_samples,
    avg(COLUMNS(* EXCLUDE (campaign_id, folder, file_name, line_no, node, logged_at)))
        FILTER (storage_iops IS DISTINCT FROM 0)
FROM parse_node_samples
GROUP BY campaign_id, folder, node
