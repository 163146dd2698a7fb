-- Word-set relevance of each answer, beside the constant grammar scores.
WITH sets AS (
    SELECT row_id, list_distinct(regexp_extract_all(lower(question_text), '[^\s\p{Z}\x0B\x85]+')) AS asked,
        list_distinct(regexp_extract_all(lower(transcript), '[^\s\p{Z}\x0B\x85]+')) AS said,
        if(said IS NULL OR len(asked) = 0, NULL, len(list_intersect(asked, said))) AS shared
    FROM exam_answers
)
SELECT row_id, coalesce(shared / (len(asked) + len(said) - shared), 0.5) AS semantic_similarity,
    coalesce(shared / len(asked), 0.5) AS lexical_overlap,
    (semantic_similarity + lexical_overlap) / 2 AS relevance_score,
    0.7::DOUBLE AS grammar_score, 0.7::DOUBLE AS coherence_score,
    0.6::DOUBLE AS terminology_score, 0.6::DOUBLE AS complexity_score
FROM sets
