-- uses: polyline
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, cutoff_ms,
    row_number() OVER (
        PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario, cutoff_ms
        ORDER BY seq_no)::INT AS crossing_no,
    run_id0 AS from_run_id,
    run_id AS to_run_id,
    x0 + (cutoff_ms - y0) * (iops - x0) / (resp_time - y0) AS crossing_iops,
    CASE WHEN resp_time > y0 THEN 'up' ELSE 'down' END AS direction
FROM (SELECT *, unnest([1, 2, 3, 4]) AS cutoff_ms FROM polyline)
WHERE sign(y0 - cutoff_ms) <> sign(resp_time - cutoff_ms)
