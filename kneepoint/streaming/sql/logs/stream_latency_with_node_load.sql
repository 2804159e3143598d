-- uses: parse_latency_samples, parse_node_samples
SELECT campaign_id, folder,
    l.file_name AS latency_file, l.line_no AS latency_line_no,
    n.file_name AS node_file, n.line_no AS node_line_no,
    logged_at, storage_latency, node, cpu, storage_iops, disk_util
FROM parse_latency_samples l JOIN parse_node_samples n USING (campaign_id, folder, logged_at)
WHERE storage_latency > 0
