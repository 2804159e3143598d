-- uses: report_line, accepted_entries
WITH crossings AS (
    SELECT *, [CASE WHEN sign(y0 - c) <> sign(resp_time - c)
        THEN x0 + (c - y0) * (iops - x0) / (resp_time - y0) END FOR c IN [1, 2, 3, 4]] AS at_level
    FROM report_line
),
drawn AS (
    SELECT campaign_id, dedup_ratio, compression_ratio, scenario,
        count(resp_time) AS drawn_points,
        max(iops) FILTER (resp_time IS NOT NULL) AS max_drawn_iops,
        max(resp_time) AS max_latency,
        min(at_level[1]) AS cutoff_1ms, min(at_level[2]) AS cutoff_2ms,
        min(at_level[3]) AS cutoff_3ms, min(at_level[4]) AS cutoff_4ms
    FROM crossings
    GROUP BY ALL
),
shared AS (
    SELECT *, split_part(scenario, '-', 1) AS access,
        regexp_extract(scenario, 'bs([0-9]+)', 1)::INT AS block_size,
        regexp_extract(scenario, 'read([0-9]+)', 1)::INT AS reads
    FROM accepted_entries JOIN drawn USING (campaign_id)
    QUALIFY count(*) OVER (PARTITION BY comparison_id, dedup_ratio, compression_ratio, scenario)
        = entries
)
SELECT comparison_id, dedup_ratio, compression_ratio, scenario, slot, campaign_id, legend, color,
    drawn_points, max_drawn_iops, max_latency, cutoff_1ms, cutoff_2ms, cutoff_3ms, cutoff_4ms,
    format('dedup{}_comp{}/{}/results.html', dedup_ratio, compression_ratio, scenario) AS page_path,
    dense_rank() OVER (
        PARTITION BY comparison_id, dedup_ratio, compression_ratio
        ORDER BY access, block_size)::INT AS grid_row,
    dense_rank() OVER (
        PARTITION BY comparison_id, dedup_ratio, compression_ratio, access, block_size
        ORDER BY reads DESC)::INT AS grid_col
FROM shared
