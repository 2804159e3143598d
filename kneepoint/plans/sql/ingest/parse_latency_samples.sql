SELECT campaign_id, folder, file_name, line_no, logged_at, fields[1] AS policy_name,
    ms[2] AS storage_latency, ms[3] AS network_latency, ms[4] AS cluster_latency,
    ms[5] AS data_latency, ms[6] AS disk_latency, ms[7] AS qos_max, ms[8] AS qos_min,
    ms[9] AS nvram_latency, ms[10] AS cloud_latency, ms[11] AS flexcache_latency,
    ms[12] AS sm_sync_latency, ms[13] AS va_latency, ms[14] AS av_scan_latency
FROM (
    SELECT DISTINCT ON (campaign_id, folder, file_name, line_no) *,
        regexp_extract_all(line_text, '[^ \t\r]+') AS fields,
        [try_cast(regexp_extract(f, '([0-9.]+)(us|ms)', 1) AS DOUBLE)
            / CASE regexp_extract(f, '([0-9.]+)(us|ms)', 2) WHEN 'us' THEN 1000 ELSE 1 END
            FOR f IN fields] AS ms
    FROM latency_log_lines WHERE contains(line_text, 'total-')
)
