-- uses: retry_status
SELECT DISTINCT campaign_id, sweep_id, target_iops, alert_type, service, address
FROM retry_status
JOIN campaigns USING (campaign_id)
JOIN (SELECT *, upper(unnest(message_types)) AS alert_type FROM channels) USING (campaign_id)
WHERE failures > 0 AND failures >= max_retry AND address <> ''
    AND (alert_type = 'WARNING' OR (alert_type = 'ERROR' AND target_iops = 'max'))
