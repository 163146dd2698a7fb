-- Vocabulary, word classes, complexity and speech quality of each answer.
WITH answers AS (
    SELECT row_id, lower(regexp_replace(transcript, '<[^>]+>', '', 'g')) AS said FROM exam_answers
), tokens AS (
    SELECT row_id,
        unnest(regexp_extract_all(if(regexp_matches(said, '[a-zа-яё]'), said, 'пустой ответ'), '[\p{L}\p{N}_]+')) AS term
    FROM answers
), forms AS (
    SELECT DISTINCT ON (term) term, canonical, tag FROM lexicon WHERE list_name = 'word_form' ORDER BY term, entry_id
), tagged AS (
    SELECT row_id, coalesce(canonical, term) AS lemma,
        CASE WHEN canonical IS NOT NULL THEN tag WHEN regexp_matches(term, '(ый|ая|ое|ые)$') THEN 'ADJF'
            WHEN regexp_matches(term, '(ть|ет|ит|ут|ют)$') THEN 'VERB' ELSE 'NOUN' END AS tag
    FROM tokens LEFT JOIN forms USING (term)
)
SELECT row_id, count(*)::INT AS words, count(DISTINCT lemma)::INT AS lemmas,
    (count(*) FILTER (tag = 'NOUN'))::INT AS nouns, (count(*) FILTER (tag = 'VERB'))::INT AS verbs,
    (count(*) FILTER (tag = 'ADJF'))::INT AS adjectives,
    lemmas / words AS diversity, nouns / words AS noun_ratio, verbs / words AS verb_ratio,
    adjectives / words AS adjective_ratio,
    least(1, avg(CASE coalesce(tag, 'none') WHEN 'none' THEN 0 WHEN 'ADJF' THEN 1.6 WHEN 'ADVB' THEN 1.8
        WHEN 'GRND' THEN 1.9 WHEN 'PREP' THEN 1.2 WHEN 'CONJ' THEN 1.1 WHEN 'VERB' THEN 1.4 WHEN 'INFN' THEN 1.3
        WHEN 'PRTF' THEN 1.5 WHEN 'PRTS' THEN 1.5 ELSE 1 END)) AS complexity,
    round(190 - 100 * (diversity + noun_ratio + verb_ratio + adjective_ratio + complexity), 9) AS speech_quality
FROM tagged GROUP BY row_id
