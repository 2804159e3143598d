-- uses: polyline, cutoffs, summaries
WITH drawn AS (
    SELECT * FROM cutoffs JOIN summaries
        USING (campaign_id, dedup_ratio, compression_ratio, scenario)
    WHERE max_latency IS NOT NULL
)
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, 'actual' AS series,
    seq_no::INT AS seq_no,
    iops AS x, resp_time AS y, NULL::DOUBLE AS x2, NULL::DOUBLE AS y2, 'blue' AS color
FROM polyline
UNION ALL
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, 'cutoff', cutoff_ms,
    cutoff_iops, cutoff_ms, NULL, NULL, 'gray'
FROM drawn WHERE cutoff_iops IS NOT NULL
UNION ALL
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, 'guide_h', cutoff_ms,
    0, cutoff_ms, coalesce(nullif(cutoff_iops, 0), max_iops), cutoff_ms, 'gray'
FROM drawn
UNION ALL
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, 'guide_v', cutoff_ms,
    cutoff_iops, 0, cutoff_iops, cutoff_ms, 'gray'
FROM drawn WHERE cutoff_iops <> 0
