-- The latest run with a load for each curve and throttled target.
-- uses: runs
SELECT *, count(*) OVER same_load - 1 AS superseded
FROM runs
WHERE iops IS NOT NULL AND target_iops <> 'max'
WINDOW same_load
    AS (PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario, target_iops)
QUALIFY row_number() OVER (same_load ORDER BY started_at DESC, run_id DESC) = 1
