-- Dense and sparse top tens, fused by reciprocal rank and reranked by word overlap.
WITH texts AS (
    SELECT 'question' AS side, question_id AS id, question AS body, embedding::DOUBLE[] AS v FROM questions
    UNION ALL SELECT 'passage', id, passage, embedding::DOUBLE[] FROM text_storage
), vectors AS (
    FROM texts
    WHERE len(v) = 64 AND len(list_filter(v, lambda x: isfinite(x))) = 64 AND list_filter(v, lambda x: x <> 0) <> []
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
    SELECT 'sparse' AS source, q.id AS question_id, p.id AS passage_id, sum(q.weight * p.weight) AS score
    FROM weights q JOIN weights p USING (term) WHERE q.side = 'question' AND p.side = 'passage' GROUP BY ALL
    UNION ALL
    SELECT 'dense', q.id, p.id, list_cosine_similarity(q.v, p.v)
    FROM vectors q, vectors p WHERE q.side = 'question' AND p.side = 'passage'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source, question_id ORDER BY round(score, 9) DESC, passage_id) AS place
    FROM scored QUALIFY place <= 10
), fused AS (
    SELECT question_id, passage_id, sum(1 / (60 + place)) AS fused_score FROM ranked GROUP BY ALL
), reranked AS (
    SELECT fused.*, passage, list_distinct(regexp_extract_all(lower(question), '[^\s\p{Z}\x0B\x85]+')) AS asked,
        len(list_intersect(asked, regexp_extract_all(lower(passage), '[^\s\p{Z}\x0B\x85]+'))) AS shared,
        coalesce(shared / nullif(len(asked), 0), 0) AS rerank_score
    FROM fused JOIN questions USING (question_id) JOIN text_storage ON id = passage_id
)
SELECT question_id,
    row_number() OVER (
        PARTITION BY question_id ORDER BY round(rerank_score, 9) DESC, round(fused_score, 9) DESC, passage_id
    )::INT AS result_rank,
    passage_id, passage, fused_score, rerank_score
FROM reranked QUALIFY result_rank <= 10
