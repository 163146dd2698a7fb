-- TF-IDF weights of the words and word pairs of room names.
WITH tokens AS (
    SELECT row_id, unmatched IN (0, 1) AS labelled,
        regexp_extract_all(lower(coalesce(supplier_room_name, 'нет_описания')), '[\p{L}\p{N}_]{2,}') AS words
    FROM rooms
), terms AS (
    SELECT row_id, labelled, unnest(words || list_transform(words[2:], lambda w, i: words[i] || ' ' || w)) AS term
    FROM tokens
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM tokens WHERE labelled)) / (1 + count(DISTINCT row_id))) + 1 AS idf
    FROM terms WHERE labelled GROUP BY term ORDER BY count(*) DESC, term LIMIT 5000
), raw AS (
    SELECT row_id, term, sum(idf) AS weight FROM terms JOIN vocabulary USING (term) GROUP BY ALL
)
SELECT row_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY row_id)) AS weight FROM raw
