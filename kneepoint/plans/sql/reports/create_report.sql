-- uses: run_folders, result_rows
WITH kept AS (
    SELECT * FROM result_rows JOIN run_folders USING (folder)
    WHERE iops IS NOT NULL AND target_iops <> 'max'
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario, target_iops
        ORDER BY stamp DESC, folder DESC) = 1
),
line AS (
    SELECT campaign_id, folder, lag(iops) OVER along AS x0, lag(resp_time) OVER along AS y0
    FROM kept WHERE resp_time IS NOT NULL
    WINDOW along AS (
        PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario
        ORDER BY iops, stamp, folder)
)
SELECT campaign_id, dedup_ratio, compression_ratio, scenario,
    split_part(scenario, '-', 1) AS random_sequential,
    regexp_extract(scenario, 'bs([0-9]+)', 1)::INT AS block_size_kb,
    regexp_extract(scenario, 'read([0-9]+)', 1)::INT AS read_ratio,
    count(*) AS points,
    min(crossings[1]) AS cutoff_1ms,
    min(crossings[2]) AS cutoff_2ms,
    min(crossings[3]) AS cutoff_3ms,
    min(crossings[4]) AS cutoff_4ms,
    max(iops) AS max_iops,
    first(resp_time ORDER BY iops DESC, stamp, folder) AS latency_at_max_iops,
    max(resp_time) AS max_latency,
    first(iops ORDER BY resp_time DESC, stamp, folder)
        FILTER (resp_time IS NOT NULL) AS iops_at_max_latency,
    first(target_iops ORDER BY iops DESC, stamp, folder) AS target_at_max_iops
FROM (
    SELECT *, [
        CASE WHEN sign(y0 - c) <> sign(resp_time - c)
            THEN x0 + (c - y0) * (iops - x0) / (resp_time - y0) END
        FOR c IN [1, 2, 3, 4]] AS crossings
    FROM kept LEFT JOIN line USING (campaign_id, folder)
)
GROUP BY ALL
