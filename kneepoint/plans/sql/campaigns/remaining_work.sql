-- uses: runs, init_test_matrix
WITH open_items AS (
    SELECT campaign_id, dedup_ratio, compression_ratio, scenario,
        min(item_no) AS item_no, count(DISTINCT run_id) AS attempts
    FROM init_test_matrix LEFT JOIN runs
        USING (campaign_id, dedup_ratio, compression_ratio, scenario)
    GROUP BY ALL
    HAVING count(*) FILTER (iops > 0 AND target_iops <> 'max') = 0
)
SELECT open_items.*,
    row_number() OVER queue::INT AS queue_no,
    row_number() OVER queue * 10 * (test_duration + test_warmup + cooldown_wait)
        AS seconds_until_done
FROM open_items JOIN campaigns USING (campaign_id)
WINDOW queue AS (PARTITION BY campaign_id ORDER BY item_no)
