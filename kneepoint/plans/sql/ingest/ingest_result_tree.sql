-- uses: run_folders, result_rows
WITH files AS (
    SELECT campaign_id, folder, CASE
        WHEN stamp IS NULL THEN 'excluded'
        WHEN started_at IS NULL THEN 'bad_stamp'
        WHEN row_no IS NULL THEN 'no_data'
        ELSE 'loaded'
    END AS status
    FROM report_files
    LEFT JOIN run_folders USING (folder)
    LEFT JOIN result_rows USING (campaign_id, folder, file_name)
    WHERE file_name = 'result.csv'
),
loaded AS (
    SELECT campaign_id, folder, 'loaded' AS status, dedup_ratio, compression_ratio, scenario,
        target_iops, started_at,
        r.* EXCLUDE (campaign_id, folder, file_name, row_no, header, cells, numbers),
        len([name FOR name, i IN header
            IF list_position(header, name) = i AND numbers[i] IS NOT NULL AND name NOT IN (
                'target_iops', 'timestamp',
                'iops', 'throughput', 'blocksize', 'read_pct', 'resp_time', 'read_resp',
                'write_resp', 'read_max', 'write_max', 'resp_stddev', 'queue_depth',
                'cpu_sys+u', 'cpu_sys')])::INT AS extra_values
    FROM result_rows r JOIN run_folders USING (folder)
)
SELECT * FROM files LEFT JOIN loaded USING (campaign_id, folder, status)
