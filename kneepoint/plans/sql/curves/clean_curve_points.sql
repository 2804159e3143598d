-- uses: points
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, target_iops,
    run_id, started_at, iops, throughput, resp_time, superseded
FROM points
