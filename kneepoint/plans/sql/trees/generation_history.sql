-- uses: folder_names, result_rows
WITH generations AS (
    SELECT campaign_id, dedup_ratio, compression_ratio, scenario, generation,
        count(*) AS points,
        max(iops) AS max_iops,
        first(resp_time ORDER BY iops DESC, stamp, folder) AS latency_at_max_iops
    FROM (
        SELECT *, coalesce(archive_no, 0) AS generation
        FROM result_rows JOIN folder_names USING (folder)
        WHERE is_run AND iops IS NOT NULL AND target_iops <> 'max'
        QUALIFY row_number() OVER (
            PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario, generation,
                target_iops
            ORDER BY stamp DESC, folder DESC) = 1
    )
    GROUP BY ALL
)
SELECT g.*, g.max_iops / nullif(c.max_iops, 0) AS ratio_to_current
FROM generations g
LEFT JOIN (SELECT * FROM generations WHERE generation = 0) c
    USING (campaign_id, dedup_ratio, compression_ratio, scenario)
