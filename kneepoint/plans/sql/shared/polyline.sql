-- The points with a latency in order of load, each with the one before it.
-- uses: points
SELECT *,
    row_number() OVER along AS seq_no,
    lag(iops) OVER along AS x0,
    lag(resp_time) OVER along AS y0,
    lag(run_id) OVER along AS run_id0,
    lead(resp_time) OVER along AS y2
FROM points
WHERE resp_time IS NOT NULL
WINDOW along AS (
    PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario
    ORDER BY iops, started_at, run_id)
