-- uses: init_test_matrix, last_checkpoints
SELECT campaign_id, item_no, item_no - finished AS resume_no,
    dedup_ratio, compression_ratio, scenario, checkpoint_id
FROM init_test_matrix JOIN (
    SELECT campaign_id, checkpoint_id, min(item_no) AS finished
    FROM init_test_matrix
    JOIN last_checkpoints USING (campaign_id, dedup_ratio, compression_ratio, scenario)
    WHERE test_mode IN ('auto', 'inc') GROUP BY ALL
) USING (campaign_id)
WHERE item_no > finished
