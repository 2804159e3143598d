-- uses: runs
WITH deliveries AS (
    SELECT campaign_id, dedup_ratio, compression_ratio, scenario,
        date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS new_runs
    FROM runs GROUP BY ALL
),
standing AS (
    SELECT * FROM deliveries JOIN runs USING (campaign_id, dedup_ratio, compression_ratio, scenario)
    WHERE date_trunc('month', loaded_at) <= load_month AND iops IS NOT NULL AND target_iops <> 'max'
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario, load_month, target_iops
        ORDER BY started_at DESC, run_id DESC) = 1
),
line AS (
    SELECT run_id, load_month, lag(iops) OVER along AS x0, lag(resp_time) OVER along AS y0
    FROM standing WHERE resp_time IS NOT NULL
    WINDOW along AS (
        PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario, load_month
        ORDER BY iops, started_at, run_id)
)
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, load_month, new_runs,
    count(run_id) AS points,
    max(iops) AS max_iops,
    min(CASE WHEN sign(y0 - 2) <> sign(resp_time - 2)
        THEN x0 + (2 - y0) * (iops - x0) / (resp_time - y0) END) AS cutoff_2ms
FROM deliveries
LEFT JOIN standing
    USING (campaign_id, dedup_ratio, compression_ratio, scenario, load_month, new_runs)
LEFT JOIN line USING (run_id, load_month)
GROUP BY ALL
