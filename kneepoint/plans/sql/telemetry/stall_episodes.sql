-- uses: parse_node_samples
WITH samples AS (
    SELECT *,
        count(*) FILTER (storage_iops <> 0) OVER in_file AS busy_so_far,
        lag(storage_iops) OVER in_file AS earlier,
        lead(storage_iops) OVER in_file AS later
    FROM parse_node_samples
    WHERE storage_iops IS NOT NULL
    WINDOW in_file AS (PARTITION BY campaign_id, folder, file_name ORDER BY line_no)
)
SELECT campaign_id, folder, file_name, min(line_no) AS first_line_no, node,
    max(line_no) AS last_line_no,
    count(*) AS idle_samples,
    first(logged_at ORDER BY line_no) AS started_at,
    first(earlier ORDER BY line_no) AS iops_before,
    last(later ORDER BY line_no) AS iops_after
FROM samples
WHERE storage_iops = 0
GROUP BY campaign_id, folder, file_name, node, busy_so_far
HAVING iops_before IS NOT NULL AND iops_after IS NOT NULL
