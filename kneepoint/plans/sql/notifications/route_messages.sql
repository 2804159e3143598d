SELECT DISTINCT message_id, service, campaign_id, address, upper(message_type) AS message_type,
    sent_at, title, message_body, coalesce(len(attachments), 0)::INT AS attachment_count
FROM messages
JOIN (SELECT *, unnest(message_types) AS subscribed FROM channels) USING (campaign_id)
WHERE address <> '' AND upper(subscribed) = upper(message_type)
