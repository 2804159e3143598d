-- uses: runs
SELECT campaign_id, node,
    count(*) AS observations,
    count(*) FILTER (is_busiest) AS times_busiest,
    avg(relative_load) AS mean_relative_load,
    max(relative_load) AS max_relative_load,
    avg(cpu) AS mean_cpu
FROM (
    SELECT *,
        storage_iops / avg(storage_iops) OVER run AS relative_load,
        storage_iops = max(storage_iops) OVER run AS is_busiest
    FROM (SELECT run_id, campaign_id, unnest(nodes, recursive := true) FROM runs)
    WHERE node IS NOT NULL AND storage_iops > 0
    WINDOW run AS (PARTITION BY run_id)
    QUALIFY count(*) OVER run > 1
)
GROUP BY ALL
