-- Each campaign's latest checkpoint.
SELECT * FROM checkpoints
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY saved_at DESC, checkpoint_id DESC) = 1
