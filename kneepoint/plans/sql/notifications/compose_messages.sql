-- uses: route_messages, attachment_links
WITH lines AS (
    SELECT *,
        link.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
            AS quoted,
        CASE
            WHEN service = 'mobile' AND link_kind <> 'page' THEN NULL
            WHEN service <> 'webhook' THEN link
            WHEN link_kind = 'image' THEN '<img alt="Chart" src="' || quoted || '">'
            WHEN link_kind = 'workbook' THEN '<a href="' || quoted || '">Workbook</a>'
            WHEN link_kind = 'page' THEN '<a href="' || quoted || '">Interactive chart</a>'
        END AS line
    FROM route_messages LEFT JOIN attachment_links USING (message_id)
)
SELECT message_id, service, address, title,
    concat_ws(E'\n', message_body, string_agg(line, E'\n' ORDER BY attachment_no)) AS outgoing_text
FROM lines
GROUP BY message_id, service, address, title, message_body
