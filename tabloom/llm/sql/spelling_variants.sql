WITH runs AS (
    SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents
), words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM runs
    WHERE length(run) >= 5
    GROUP BY ALL
    HAVING n >= 3
), shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT one.word, other.word AS near FROM shortened AS one JOIN shortened AS other USING (place, rest)
    WHERE one.word <> other.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
), nearest AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS best, max(n) AS best_n
    FROM pairs JOIN words ON near = words.word
    GROUP BY ALL
), formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 2 * n, best, NULL) AS form, if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN nearest USING (word)
)
SELECT word, form, root, n, n_near, form_n
FROM formed JOIN (
    WITH RECURSIVE rooted AS (
        SELECT word, word AS root FROM formed WHERE form IS NULL
        UNION ALL SELECT formed.word, root FROM formed JOIN rooted ON form = rooted.word
    )
    FROM rooted
) USING (word)
