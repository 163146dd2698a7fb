-- The size of the knowledge base in passages and words.
SELECT count(*) AS passages, avg(words) AS mean_words, median(words) AS median_words, min(words)::INT AS min_words,
    max(words)::INT AS max_words, coalesce(max(id, 3), []) AS newest_ids
FROM (SELECT id, len(regexp_extract_all(passage, '[^\s\p{Z}\x0B\x85]+')) AS words FROM text_storage)
