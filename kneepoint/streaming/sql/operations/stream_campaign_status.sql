WITH typed AS (
    SELECT DISTINCT message_id, campaign_id, sent_at, upper(message_type) AS kind,
        MAP {'START': 'running', 'RESUME': 'running', 'SUSPEND': 'suspended',
            'FINISH': 'finished', 'ERROR': 'aborted'}[kind] AS state
    FROM messages
)
SELECT campaign_id,
    coalesce(last(state ORDER BY sent_at, message_id) FILTER (state IS NOT NULL), 'unknown')
        AS status,
    max(sent_at) FILTER (state IS NOT NULL) AS status_since,
    count(*) FILTER (kind = 'REPORT') AS reports,
    count(*) FILTER (kind = 'WARNING') AS warnings,
    count(*) FILTER (kind = 'ERROR') AS errors,
    max(sent_at) AS last_message_at
FROM typed
GROUP BY ALL
