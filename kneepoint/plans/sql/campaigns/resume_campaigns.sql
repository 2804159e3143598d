-- uses: resume_matrix_campaign, resume_file_campaign
SELECT campaign_id, resume_no, test_mode, w.dedup_ratio, w.compression_ratio, w.scenario,
    target_iops, rebuild, checkpoint_id
FROM (
    SELECT * FROM resume_matrix_campaign NATURAL JOIN init_test_matrix
    UNION ALL BY NAME
    SELECT * FROM resume_file_campaign
) w
JOIN checkpoints USING (campaign_id, checkpoint_id)
