-- uses: runs
SELECT run_id, campaign_id, sweep_id,
    row_number() OVER so_far::INT AS attempt_no,
    count(DISTINCT target_iops) OVER so_far AS targets_so_far,
    count(*) FILTER (iops IS NULL OR iops <= 0) OVER so_far AS failures_so_far,
    max(iops) OVER so_far AS best_iops_so_far,
    (epoch_us(started_at) - epoch_us(min(started_at) OVER so_far)) // 1000000 AS elapsed_seconds
FROM runs
WINDOW so_far AS (PARTITION BY campaign_id, sweep_id ORDER BY started_at, run_id)
