-- uses: polyline, scenarios
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, target_iops, run_id, iops, resp_time,
    resp_time / greatest(y0, y2) AS spike_ratio
FROM polyline JOIN scenarios USING (scenario)
WHERE y0 IS NOT NULL AND y2 IS NOT NULL AND greatest(y0, y2) > 0 AND spike_ratio > 1.5
