-- uses: runs, scenarios
SELECT campaign_id, folder, count(*) OVER same_folder AS runs, run_id, iops, resp_time,
    (15 + 13 * (breakdown IS NOT NULL)::INT
        + 4 * coalesce(list_unique([n.node FOR n IN nodes]), 0))::INT AS column_count
FROM (
    SELECT *, format('dedup{0}_comp{1}/{2}/{2}-iops{3}_{4}', dedup_ratio, compression_ratio,
        scenario,
        target_iops, strftime(started_at, '%Y%m%d-%H%M%S')) AS folder
    FROM runs JOIN scenarios USING (scenario)
    WHERE dedup_ratio BETWEEN 0 AND 999999999 AND compression_ratio BETWEEN 0 AND 999999999
        AND regexp_full_match(target_iops, 'max|0|[1-9][0-9]{0,8}')
)
WINDOW same_folder AS (PARTITION BY campaign_id, folder)
QUALIFY run_id = max(run_id) OVER same_folder
