-- uses: polyline
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, cutoff_ms,
    min(CASE WHEN sign(y0 - cutoff_ms) <> sign(resp_time - cutoff_ms)
        THEN x0 + (cutoff_ms - y0) * (iops - x0) / (resp_time - y0) END) AS cutoff_iops,
    CASE
        WHEN bool_and(resp_time < cutoff_ms) THEN 'below'
        WHEN bool_and(resp_time > cutoff_ms) THEN 'above'
        WHEN bool_and(resp_time = cutoff_ms) THEN 'on'
        ELSE 'crossed'
    END AS crossing_state
FROM polyline
JOIN (SELECT DISTINCT campaign_id, unnest(cutoff_latency) AS cutoff_ms FROM campaigns)
    USING (campaign_id)
GROUP BY ALL
