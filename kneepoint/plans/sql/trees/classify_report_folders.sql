-- uses: folder_names
WITH folders AS (
    SELECT *, CASE
        WHEN folder = '' THEN 'root'
        WHEN regexp_full_match(folder, 'dedup(0|[1-9][0-9]{0,8})_comp(0|[1-9][0-9]{0,8})')
            THEN 'ratio'
        WHEN archive_no IS NOT NULL THEN 'archived'
        WHEN is_scenario THEN 'scenario'
        WHEN is_run THEN 'run'
        ELSE 'ignored'
    END AS kind
    FROM (SELECT campaign_id, folder, count(*) AS files FROM report_files GROUP BY ALL)
    LEFT JOIN folder_names USING (folder)
)
SELECT campaign_id, folder, kind,
    CASE WHEN kind NOT IN ('root', 'ignored')
        THEN regexp_extract(folder, 'dedup([0-9]+)', 1)::INT END AS dedup_ratio,
    CASE WHEN kind NOT IN ('root', 'ignored')
        THEN regexp_extract(folder, 'comp([0-9]+)', 1)::INT END AS compression_ratio,
    CASE WHEN kind <> 'ignored' THEN scenario END AS scenario,
    archive_no AS generation,
    CASE WHEN kind = 'run' THEN target_iops END AS target_iops,
    CASE WHEN kind = 'run' THEN started_at END AS started_at,
    files
FROM folders
