-- How many of the moderately frequent words each room name uses.
WITH tokens AS (
    SELECT row_id, unmatched,
        unnest(regexp_extract_all(lower(coalesce(supplier_room_name, 'нет_описания')), '[a-zа-яё]+')) AS token
    FROM rooms
), vocabulary AS (
    SELECT token FROM tokens WHERE unmatched IN (0, 1) GROUP BY token HAVING count(*) BETWEEN 5 AND 5000
), known AS (
    SELECT row_id, count(DISTINCT token) AS found FROM tokens JOIN vocabulary USING (token) GROUP BY row_id
)
SELECT row_id, coalesce(found, 0)::INT AS known_words, vocabulary_size, coalesce(found / vocabulary_size, 0) AS coverage
FROM rooms LEFT JOIN known USING (row_id), (SELECT count(*) AS vocabulary_size FROM vocabulary)
