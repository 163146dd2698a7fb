-- The status and text of each attached document.
WITH documents AS (
    SELECT DISTINCT message_id, attachment.file_name, attachment.pages,
        coalesce(array_to_string(attachment.pages, ''), '') AS body,
        CASE
            WHEN user_id NOT IN (SELECT user_id FROM crew) THEN 'no_access'
            WHEN attachment.mime_type IS DISTINCT FROM 'application/pdf' THEN 'not_pdf'
            WHEN attachment.pages IS NULL OR list_count(attachment.pages) < len(attachment.pages) THEN 'failed'
            WHEN regexp_matches(body, '[^\s\p{Z}\x0B\x85]') THEN 'ok'
            ELSE 'blank'
        END AS status
    FROM chat_messages WHERE attachment IS NOT NULL
)
SELECT message_id, file_name, status, if(status = 'ok', len(pages)::INT, NULL) AS page_count,
    if(status = 'ok', body, NULL) AS full_text
FROM documents
