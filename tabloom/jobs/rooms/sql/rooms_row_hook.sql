WITH named AS (
    -- Lower-casing a dotted capital I leaves its dot behind as a character of its own.
    SELECT row_id, lower(replace(coalesce(supplier_room_name, ''), 'İ', 'i' || chr(775))) AS name FROM rooms
), worded AS (
    SELECT *, regexp_extract_all(name, '[a-zа-яё]+') AS words, len(words) = 0 AS failed,
        list_filter(words, lambda word, place: list_position(words, word) = place) AS tokens
    FROM named
)
SELECT row_id, tokens, if(failed, 0, (len(words) - len(tokens)) / len(words)) AS repeat_share,
    CASE
        WHEN failed THEN 'unknown'
        WHEN NOT regexp_matches(name, '[а-яё]') THEN 'latin'
        WHEN NOT regexp_matches(name, '[a-z]') THEN 'cyrillic'
        ELSE 'mixed'
    END AS script,
    TRY_CAST(regexp_extract(name, '(?:^|[^0-9])([0-9]{1,4})[\s\v\x85\pZ]*(?:sqm|кв\.м)', 1) AS INTEGER) AS area_sqm,
    NOT failed AND regexp_matches(name, '[(\[]') AS has_note,
    failed
FROM worded
