-- The points of the runs at every stage, each with its neighbour (x0, y0) on the polyline.
-- uses: consolidate_ledger
SELECT *, lag(iops) OVER along AS x0, lag(resp_time) OVER along AS y0
FROM (
    SELECT *, stamp || ' ' || target_iops || '_' AS time_order FROM consolidate_ledger
    WHERE iops IS NOT NULL AND target_iops <> 'max'
        AND regexp_full_match(scenario, '(rand|seq)-bs(0|[1-9][0-9]{0,8})k-read(0|[1-9][0-9]{0,8})')
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario, target_iops
        ORDER BY stamp DESC) = 1
)
WINDOW along AS (
    PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario, resp_time IS NULL
    ORDER BY iops, time_order)
