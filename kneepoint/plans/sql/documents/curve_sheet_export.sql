-- uses: points, scenarios
SELECT campaign_id, dedup_ratio, compression_ratio, scenario,
    3 + row_number() OVER (
        PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario
        ORDER BY iops, started_at, run_id)::INT AS sheet_row,
    target_iops,
    strftime(started_at, '%Y%m%d-%H%M%S') AS stamp,
    iops, throughput, blocksize, read_pct, resp_time, read_resp, write_resp, read_max,
    write_max, resp_stddev, queue_depth, cpu_sys_u, cpu_sys
FROM points JOIN scenarios USING (scenario)
