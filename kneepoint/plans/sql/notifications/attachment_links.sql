WITH files AS (
    SELECT *,
        string_split(path, '/')[-1] AS base_name,
        regexp_extract(base_name, '(?s)[^.].*(\.[^.]*)$', 1) AS extension
    FROM (SELECT DISTINCT * FROM messages) JOIN campaigns USING (campaign_id),
        unnest(attachments) WITH ORDINALITY a(path, attachment_no)
    WHERE upload_url <> ''
)
SELECT message_id, attachment_no::INT AS attachment_no,
    coalesce(upload_prefix, '') || left(base_name, length(base_name) - length(extension))
        || strftime(sent_at, '_%Y%m%d-%H%M%S') || extension AS upload_name,
    CASE extension WHEN '.png' THEN 'image' WHEN '.xlsx' THEN 'workbook' WHEN '.html' THEN 'page'
        END AS link_kind,
    CASE WHEN link_kind IS NOT NULL THEN upload_url || upload_name END AS link
FROM files
