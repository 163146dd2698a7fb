-- The ten highest TF-IDF dot products of each question.
WITH texts AS (
    SELECT 'question' AS side, question_id AS id, question AS body FROM questions
    UNION ALL SELECT 'passage', id, passage FROM text_storage
), terms AS (
    SELECT side, id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]{2,}')) AS term FROM texts
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM text_storage)) / (1 + count(DISTINCT id))) + 1 AS idf
    FROM terms WHERE side = 'passage' AND term NOT IN (SELECT term FROM lexicon WHERE list_name = 'stop_word')
    GROUP BY term ORDER BY count(*) DESC, term LIMIT 2000
), weights AS (
    SELECT side, id, term, sum(idf) / sqrt(sum(pow(sum(idf), 2)) OVER (PARTITION BY side, id)) AS weight
    FROM terms JOIN vocabulary USING (term) GROUP BY side, id, term
), scored AS (
    SELECT q.id AS question_id, p.id AS passage_id, sum(q.weight * p.weight) AS score
    FROM weights q JOIN weights p USING (term) WHERE q.side = 'question' AND p.side = 'passage' GROUP BY ALL
)
SELECT question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, passage_id)::INT AS result_rank,
    passage_id, score
FROM scored QUALIFY result_rank <= 10
