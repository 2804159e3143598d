-- One row per curve with points.
-- uses: points, cutoffs
SELECT * FROM (
    SELECT campaign_id, dedup_ratio, compression_ratio, scenario,
        count(*) AS points,
        max(iops) AS max_iops,
        first(resp_time ORDER BY iops DESC, started_at, run_id) AS latency_at_max_iops,
        max(resp_time) AS max_latency,
        first(iops ORDER BY resp_time DESC, started_at, run_id)
            FILTER (resp_time IS NOT NULL) AS iops_at_max_latency
    FROM points GROUP BY ALL
) JOIN (
    SELECT campaign_id, dedup_ratio, compression_ratio, scenario,
        max(cutoff_iops) FILTER (cutoff_ms = 1) AS cutoff_1ms,
        max(cutoff_iops) FILTER (cutoff_ms = 2) AS cutoff_2ms,
        max(cutoff_iops) FILTER (cutoff_ms = 3) AS cutoff_3ms,
        max(cutoff_iops) FILTER (cutoff_ms = 4) AS cutoff_4ms
    FROM cutoffs GROUP BY ALL
) USING (campaign_id, dedup_ratio, compression_ratio, scenario)
