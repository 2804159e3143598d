-- uses: chart_entries, polyline, scenarios
WITH grid AS (
    SELECT comparison_id, dedup_ratio, compression_ratio, scenario,
        dense_rank() OVER (
            PARTITION BY comparison_id, dedup_ratio, compression_ratio
            ORDER BY random_sequential, block_size_kb)::INT AS grid_row,
        row_number() OVER (
            PARTITION BY comparison_id, dedup_ratio, compression_ratio, random_sequential,
                block_size_kb
            ORDER BY read_ratio DESC)::INT AS grid_col
    FROM comparison_coverage JOIN scenarios USING (scenario)
    WHERE is_shared
)
SELECT comparison_id, dedup_ratio, compression_ratio, scenario, slot, seq_no::INT AS seq_no,
    iops, resp_time, legend, color, grid_row, grid_col
FROM chart_entries
JOIN grid USING (comparison_id, dedup_ratio, compression_ratio, scenario)
JOIN polyline USING (campaign_id, dedup_ratio, compression_ratio, scenario)
