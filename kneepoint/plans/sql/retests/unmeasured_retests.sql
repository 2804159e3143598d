-- uses: file_mode_plan
SELECT * EXCLUDE (saved_at) FROM (
    SELECT campaign_id, dedup_ratio, compression_ratio, scenario, target_iops, saved_at,
        min(row_no) AS first_row_no, count(*) AS times_requested
    FROM file_mode_plan JOIN pattern_files USING (campaign_id) WHERE is_valid GROUP BY ALL
) LEFT JOIN (
    SELECT campaign_id, dedup_ratio, compression_ratio, replace(scenario, '_', '-') AS scenario,
        target_iops, max(started_at) AS last_measured_at
    FROM run_results WHERE iops > 0 GROUP BY ALL
) USING (campaign_id, dedup_ratio, compression_ratio, scenario, target_iops)
WHERE NOT coalesce(last_measured_at >= saved_at, false)
