-- uses: folder_names, result_rows
WITH tree_run AS (
    SELECT campaign_id, dedup_ratio, compression_ratio, scenario, folder, iops, resp_time,
        name.target, name.stamp, name.suffix <> '' AS is_excluded
    FROM (
        SELECT *, regexp_extract(
            folder,
            '^[^/]+/[^/]+/([^/]+?)-iops(0|[1-9][0-9]{0,8}|max)_([0-9]+-[0-9]+)([^/]*)$',
            ['scenario', 'target', 'stamp', 'suffix']) AS name
        FROM report_files JOIN folder_names USING (folder)
        WHERE file_name = 'result.csv' AND archive_no IS NULL
    )
    LEFT JOIN result_rows USING (campaign_id, folder)
    WHERE name.scenario = scenario
),
kept AS (
    SELECT *, bool_or(NOT is_excluded) OVER same_target AS has_point_after
    FROM tree_run, unnest(['before', 'after']) sides(side)
    WHERE iops IS NOT NULL AND target <> 'max' AND (side = 'before' OR NOT is_excluded)
    WINDOW same_target AS (
        PARTITION BY side, campaign_id, dedup_ratio, compression_ratio, scenario, target)
    QUALIFY row_number() OVER (same_target ORDER BY stamp DESC, folder DESC) = 1
),
line AS (
    SELECT *, lag(iops) OVER along AS x0, lag(resp_time) OVER along AS y0 FROM kept
    WINDOW along AS (
        PARTITION BY side, campaign_id, dedup_ratio, compression_ratio, scenario, resp_time IS NULL
        ORDER BY iops, stamp, folder)
),
affected AS (
    SELECT campaign_id, dedup_ratio, compression_ratio, scenario, count(*) AS excluded_runs
    FROM tree_run WHERE is_excluded GROUP BY ALL
)
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, c AS cutoff_ms, excluded_runs,
    count(*) FILTER (is_excluded AND has_point_after) AS replaced_points,
    count(*) FILTER (is_excluded AND NOT has_point_after) AS lost_points,
    count(*) FILTER (side = 'before') AS points_before,
    count(*) FILTER (side = 'after') AS points_after,
    max(iops) FILTER (side = 'before') AS max_iops_before,
    max(iops) FILTER (side = 'after') AS max_iops_after,
    max(resp_time) FILTER (side = 'before') AS max_latency_before,
    max(resp_time) FILTER (side = 'after') AS max_latency_after,
    min(crossing) FILTER (side = 'before') AS cutoff_before,
    min(crossing) FILTER (side = 'after') AS cutoff_after
FROM (
    SELECT *, CASE WHEN sign(y0 - c) <> sign(resp_time - c)
        THEN x0 + (c - y0) * (iops - x0) / (resp_time - y0) END AS crossing
    FROM affected LEFT JOIN line USING (campaign_id, dedup_ratio, compression_ratio, scenario),
        unnest([1, 2, 3, 4]) thresholds(c)
)
GROUP BY ALL
