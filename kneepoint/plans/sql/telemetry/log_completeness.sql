SELECT log_kind, campaign_id, folder, file_name,
    count(DISTINCT line_no) AS distinct_lines,
    count(*) - distinct_lines AS repeated_rows,
    max(line_no) - distinct_lines AS lost_lines,
    count(DISTINCT line_no) FILTER (contains(line_text, mark)) AS samples,
    max(test_duration + test_warmup)::BIGINT AS expected_samples,
    CASE WHEN expected_samples IS NOT NULL
        THEN samples >= expected_samples AND lost_lines = 0 END AS is_complete,
    floor(max(epoch_us(received_at) - epoch_us(logged_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM (
    SELECT 'node' AS log_kind, '%' AS mark, * FROM node_log_lines
    WHERE regexp_matches(file_name, '-[0-9]+_sysstat-x\.log$')
    UNION ALL
    SELECT 'latency', 'total-', * FROM latency_log_lines
)
LEFT JOIN campaigns USING (campaign_id)
GROUP BY log_kind, campaign_id, folder, file_name
