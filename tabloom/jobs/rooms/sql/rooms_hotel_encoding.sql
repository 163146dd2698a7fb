-- Each offer with the statistics of its hotel's labelled offers.
WITH offers AS (
    SELECT row_id, unmatched, coalesce(supplier_room_name, 'нет_описания') AS name, length(name) AS chars,
        len(regexp_extract_all(name, '[^\s\p{Z}\x0B\x85]+')) AS words,
        coalesce(try_cast(regexp_extract(hotel_id, '^ *(-?[0-9]{1,18})(\.[0-9]+)? *$', 1) AS BIGINT), -1) AS hotel
    FROM rooms
), hotels AS (
    SELECT hotel, count(*) AS n, avg(unmatched) AS rate, avg(chars) AS chars, avg(words) AS words
    FROM offers WHERE unmatched IN (0, 1) GROUP BY ROLLUP (hotel)
)
SELECT row_id, o.hotel, h.n AS hotel_room_count, coalesce(h.rate, a.rate) AS hotel_target_rate,
    coalesce(h.chars, a.chars) AS hotel_avg_name_len, coalesce(h.words, a.words) AS hotel_avg_words
FROM offers o LEFT JOIN hotels h ON o.hotel = h.hotel JOIN hotels a ON a.hotel IS NULL
