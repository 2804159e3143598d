-- uses: peaks, scenarios
SELECT campaign_id, dedup_ratio, compression_ratio, scenario,
    row_number() OVER (page ORDER BY random_sequential, block_size_kb, read_ratio DESC)::INT
        AS row_no,
    dense_rank() OVER (page ORDER BY random_sequential, block_size_kb)::INT AS grid_row,
    row_number() OVER (
        PARTITION BY campaign_id, dedup_ratio, compression_ratio, random_sequential, block_size_kb
        ORDER BY read_ratio DESC)::INT AS grid_col,
    iops AS max_iops,
    resp_time AS latency_at_max_iops,
    CASE WHEN graph_title <> '' THEN graph_title || ' - ' ELSE '' END || 'Graph List' AS page_title,
    scenario || '/results.html' AS chart_link,
    scenario || '/results.xlsx' AS sheet_link,
    scenario || '/results.csv' AS csv_link
FROM peaks JOIN scenarios USING (scenario) LEFT JOIN campaigns USING (campaign_id)
WINDOW page AS (PARTITION BY campaign_id, dedup_ratio, compression_ratio)
