-- The passages that contain none of the phrases to forget.
WITH phrases AS (
    SELECT array_to_string(regexp_extract_all(message_text, '[^\s\p{Z}\x0B\x85]+')[3:], ' ') AS phrase
    FROM chat_messages SEMI JOIN crew USING (user_id) WHERE contains(lower(message_text), 'забудь, что')
)
SELECT id, passage FROM text_storage
WHERE NOT EXISTS (
    FROM phrases WHERE phrase <> '' AND contains(
        translate(passage, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    )
)
