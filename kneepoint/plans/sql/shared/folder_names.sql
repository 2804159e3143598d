-- What each folder name says, for all folders that start with a scenario folder of any generation.
SELECT folder,
    p.d::INT AS dedup_ratio,
    p.c::INT AS compression_ratio,
    p.s AS scenario,
    try_cast(p.g AS INT) AS archive_no,
    p.rest = '' AS is_scenario,
    regexp_full_match(p.rest, '/' || p.s || '-iops(0|[1-9][0-9]{0,8}|max)_[0-9]+-[0-9]+') AS is_run,
    regexp_extract(p.rest, '-iops([0-9a-z]+)_', 1) AS target_iops,
    regexp_extract(p.rest, '_([0-9-]+)$', 1) AS stamp,
    CASE WHEN strftime(try_strptime(stamp, '%Y%m%d-%H%M%S'), '%Y%m%d-%H%M%S') = stamp
        THEN try_strptime(stamp, '%Y%m%d-%H%M%S') END AS started_at
FROM (
    SELECT folder, regexp_extract(
        folder,
        '(?s)^dedup(0|[1-9][0-9]{0,8})_comp(0|[1-9][0-9]{0,8})'
            || '/((?:rand|seq)-bs(?:0|[1-9][0-9]{0,8})k-read(?:0|[1-9][0-9]{0,8}))'
            || '(?:\.([0-9]{3}))?(/.*|)$',
        ['d', 'c', 's', 'g', 'rest']) AS p
    FROM (
        SELECT folder FROM report_files
        UNION SELECT folder FROM node_log_lines
        UNION SELECT folder FROM latency_log_lines
    )
)
WHERE p.s <> ''
