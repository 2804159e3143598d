-- uses: runs, scenarios
SELECT * FROM (
    SELECT run_id, unnest([
        CASE WHEN iops IS NULL OR iops <= 0 THEN 'no_load' END,
        CASE WHEN read_ratio IS NULL THEN 'bad_scenario' END,
        CASE WHEN iops > 0 AND (resp_time IS NULL OR resp_time <= 0) THEN 'no_latency' END,
        CASE WHEN iops > 0 AND blocksize <> 1024 * block_size_kb::BIGINT THEN 'block_size' END,
        CASE WHEN iops > 0 AND abs(read_pct - read_ratio) > 1 THEN 'read_mix' END,
        CASE WHEN iops > 0 AND abs(throughput - iops * blocksize / 1048576)
            > 0.01 + 0.01 * (iops * blocksize / 1048576) THEN 'throughput' END
    ]) AS failed_check, campaign_id, scenario
    FROM runs LEFT JOIN scenarios USING (scenario)
)
WHERE failed_check IS NOT NULL
