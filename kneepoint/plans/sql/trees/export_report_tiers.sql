WITH files AS (
    SELECT campaign_id, folder, file_name,
        max(size_bytes) AS size_bytes,
        count(DISTINCT line_no) AS log_lines,
        suffix(file_name, '.xlsx') OR suffix(file_name, '.png') OR file_name IN (
            'graphlist.html', 'results.html', 'results.csv', 'result_scenario.csv',
            'result_dedupcomp.csv', 'results_all.csv') AS is_summary
    FROM (
        SELECT * FROM report_files
        UNION ALL BY NAME SELECT * FROM node_log_lines
        UNION ALL BY NAME SELECT * FROM latency_log_lines
    )
    GROUP BY campaign_id, folder, file_name
)
SELECT 'summary' AS export_level, * EXCLUDE (is_summary) FROM files WHERE is_summary
UNION ALL
SELECT 'log', * EXCLUDE (is_summary) FROM files
WHERE is_summary OR file_name LIKE '%sysstat%.log'
    OR file_name IN ('totals.html', 'result.csv', 'qos_statistics_latency_show.log')
