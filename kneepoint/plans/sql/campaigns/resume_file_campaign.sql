-- uses: file_mode_plan, last_checkpoints
SELECT campaign_id, row_no,
    row_number() OVER (PARTITION BY campaign_id ORDER BY row_no)::INT AS resume_no,
    dedup_ratio, compression_ratio, scenario, target_iops, rebuild, checkpoint_id
FROM file_mode_plan JOIN (
    SELECT campaign_id, checkpoint_id, min(row_no) AS finished
    FROM file_mode_plan p JOIN last_checkpoints c
        USING (campaign_id, dedup_ratio, compression_ratio)
    WHERE test_mode = 'file' AND p.scenario = replace(c.scenario, '_', '-')
        AND replace(target_iops, 'max', '0')::BIGINT = iops
    GROUP BY ALL
) USING (campaign_id)
WHERE is_valid AND row_no > finished
