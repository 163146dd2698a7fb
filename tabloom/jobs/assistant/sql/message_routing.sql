-- Each message with its sender and the first rule that applies.
SELECT DISTINCT message_id, m.user_id, tab_number, surname,
    CASE
        WHEN c.user_id IS NULL THEN 'no_access'
        WHEN attachment IS NOT NULL THEN 'document'
        WHEN coalesce(message_text, '') = '' THEN 'empty'
        WHEN contains(lowered, 'добавить информацию') THEN 'help'
        WHEN contains('обратная связь /feedback', lowered) THEN 'feedback'
        WHEN contains(lowered, 'запомни') THEN 'remember'
        WHEN contains(lowered, 'забудь, что') THEN 'forget'
        WHEN contains(lowered, 'выйти') THEN 'exit'
        WHEN contains(lowered, 'удалить дубликаты') THEN 'dedupe'
        WHEN contains(lowered, 'сколько бортпроводников') THEN 'user_count'
        WHEN contains(lowered, 'спасибо') THEN 'thanks'
        WHEN contains(message_text, 'исправить') THEN 'correction'
        WHEN contains(message_text, 'добавить') THEN 'suggestion'
        WHEN message_text IN ('телефон', 'почта', 'питание') THEN 'clarify'
        ELSE 'question'
    END AS route
FROM (SELECT *, lower(message_text) AS lowered FROM chat_messages) m LEFT JOIN crew c ON m.user_id = c.user_id
