-- uses: ingest_result_tree
SELECT campaign_id, status,
    count(*) AS files,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (iops > 0) AS successful_runs,
    max(started_at) AS newest_started_at
FROM ingest_result_tree JOIN report_files USING (campaign_id, folder)
WHERE file_name = 'result.csv'
GROUP BY ALL
