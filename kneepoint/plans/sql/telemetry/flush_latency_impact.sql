-- uses: parse_latency_samples, parse_node_samples
SELECT campaign_id, folder,
    count(*) FILTER (flushing) AS flush_samples,
    count(*) FILTER (NOT flushing) AS quiet_samples,
    avg(storage_latency) FILTER (flushing) AS flush_latency,
    avg(storage_latency) FILTER (NOT flushing) AS quiet_latency,
    flush_latency / quiet_latency AS slowdown
FROM (
    SELECT campaign_id, folder, l.file_name, l.line_no, storage_latency,
        bool_or(cp_time > 0) AS flushing
    FROM parse_latency_samples l JOIN parse_node_samples USING (campaign_id, folder, logged_at)
    WHERE storage_latency > 0 AND cp_time IS NOT NULL
    GROUP BY ALL
)
GROUP BY campaign_id, folder
