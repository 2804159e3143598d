-- uses: summaries, peaks, scenarios
SELECT campaign_id, dedup_ratio, compression_ratio, scenario,
    random_sequential, block_size_kb, read_ratio, points,
    cutoff_1ms, cutoff_2ms, cutoff_3ms, cutoff_4ms,
    max_iops, latency_at_max_iops, max_latency, iops_at_max_latency,
    run_id, target_iops, started_at, throughput, blocksize, read_pct, read_resp, write_resp,
    read_max, write_max, resp_stddev, queue_depth, cpu_sys_u, cpu_sys
FROM summaries
JOIN peaks USING (campaign_id, dedup_ratio, compression_ratio, scenario)
JOIN scenarios USING (scenario)
