-- uses: runs, run_folders, file_figures, raw_runs, reload_published_curves
WITH candidate AS (
    SELECT *, 1 AS stage_no, run_id AS rank, strftime(started_at, '%Y%m%d-%H%M%S') AS stamp,
        breakdown.storage_latency, list_avg([n.cpu FOR n IN nodes]) AS mean_cpu,
        list_count(flatten([[n.cpu, n.storage_iops, n.cache_hit, n.disk_util] FOR n IN nodes]))
            AS node_values
    FROM runs
    UNION ALL BY NAME
    SELECT *, 2 AS stage_no FROM file_figures JOIN run_folders USING (folder)
    WHERE file_name = 'result.csv' AND row_no = 1
    UNION ALL BY NAME
    SELECT *, 3 AS stage_no FROM raw_runs
    UNION ALL BY NAME
    SELECT p.*, 4 AS stage_no, row_no AS rank, storage_latency, mean_cpu, node_values
    FROM reload_published_curves p JOIN file_figures f USING (campaign_id, row_no)
    WHERE f.file_name = 'results.csv'
        AND f.folder = format('dedup{}_comp{}/{}', dedup_ratio, compression_ratio, scenario)
        AND regexp_full_match(target_iops, '0|[1-9][0-9]{0,8}|max')
        AND regexp_full_match(stamp, '[0-9]+-[0-9]+')
)
SELECT campaign_id, dedup_ratio, compression_ratio, scenario, target_iops, stamp,
    CASE WHEN strftime(try_strptime(stamp, '%Y%m%d-%H%M%S'), '%Y%m%d-%H%M%S') = stamp
        THEN try_strptime(stamp, '%Y%m%d-%H%M%S') END AS started_at,
    ['ledger', 'result_file', 'raw', 'published'][stage_no] AS stage,
    count(*) OVER same_run AS candidates,
    iops, throughput, blocksize, read_pct, resp_time, read_resp, write_resp, read_max, write_max,
    resp_stddev, queue_depth, cpu_sys_u, cpu_sys, storage_latency, mean_cpu,
    coalesce(node_values, 0)::INT AS node_values
FROM candidate
WINDOW same_run AS (
    PARTITION BY campaign_id, dedup_ratio, compression_ratio, scenario, target_iops, stamp)
QUALIFY row_number() OVER (same_run ORDER BY stage_no, rank DESC) = 1
