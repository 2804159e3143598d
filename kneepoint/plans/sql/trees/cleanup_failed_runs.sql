-- uses: result_rows
SELECT campaign_id, folder, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes
FROM report_files JOIN result_rows USING (campaign_id, folder)
WHERE coalesce(
    iops, throughput, blocksize, read_pct, resp_time, read_resp, write_resp, read_max,
    write_max, resp_stddev, queue_depth, cpu_sys_u, cpu_sys) IS NULL
GROUP BY ALL
