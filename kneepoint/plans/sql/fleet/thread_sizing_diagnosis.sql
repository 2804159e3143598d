-- uses: points
SELECT campaign_id, dedup_ratio, compression_ratio, scenario,
    resp_time AS peak_latency,
    min_latency,
    resp_time / min_latency AS latency_growth,
    CASE
        WHEN resp_time > 100 THEN 'fewer_threads'
        WHEN latency_growth < 2 THEN 'more_threads'
        ELSE 'keep'
    END AS advice,
    server_count::BIGINT * server_threads AS threads,
    queue_depth / nullif(threads, 0) AS queue_fill
FROM (
    SELECT *, min(resp_time) OVER curve AS min_latency
    FROM points WHERE iops > 0 AND resp_time > 0
    WINDOW curve AS (PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario)
    QUALIFY count(*) OVER curve > 1
        AND row_number() OVER (curve ORDER BY iops DESC, started_at, run_id) = 1
)
LEFT JOIN campaigns USING (campaign_id)
