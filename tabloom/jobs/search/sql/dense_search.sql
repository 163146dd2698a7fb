-- The five highest cosines of each question, by comparing every pair.
WITH vectors AS (
    SELECT * FROM (
        SELECT 'question' AS side, question_id AS id, embedding::DOUBLE[] AS v FROM questions
        UNION ALL SELECT 'passage', id, embedding::DOUBLE[] FROM text_storage
    ) WHERE len(v) = 64 AND len(list_filter(v, lambda x: isfinite(x))) = 64 AND list_filter(v, lambda x: x <> 0) <> []
), scored AS (
    SELECT q.id AS question_id, p.id AS passage_id, list_cosine_similarity(q.v, p.v) AS score
    FROM vectors q, vectors p WHERE q.side = 'question' AND p.side = 'passage'
)
SELECT question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, passage_id)::INT AS result_rank,
    passage_id, score
FROM scored QUALIFY result_rank <= 5
