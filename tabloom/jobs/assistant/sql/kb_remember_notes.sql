-- The knowledge base with the dictated notes appended.
WITH notes AS (
    SELECT DISTINCT message_id, regexp_extract_all(replace(message_text, ':', ''), '[^\s\p{Z}\x0B\x85]+') AS words
    FROM chat_messages SEMI JOIN crew USING (user_id) WHERE contains(lower(message_text), 'запомни')
)
SELECT id, passage, NULL::BIGINT AS message_id FROM text_storage
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM text_storage) + row_number() OVER (ORDER BY message_id),
    coalesce(array_to_string(words[2:], ' '), ''), message_id
FROM notes
