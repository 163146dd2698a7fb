-- Each booking request judged alone against the stored slots.
WITH requests AS (
    SELECT DISTINCT request_id, user_id, slot_date, try_strptime(slot_date, '%d.%m.%Y')::DATE AS day
    FROM crew_requests WHERE kind = 'book'
), facts AS (
    SELECT request_id, c.crew_position,
        list_transform([-2, -1, 0, 1, 2], lambda step: strftime(day + step, '%d.%m.%Y')) AS around,
        (SELECT coalesce(list(s.slot_date), []) FROM day_off s WHERE s.tab_number = c.tab_number) AS held,
        (
            SELECT count(*) FROM day_off s
            WHERE s.tab_number IS NULL AND s.slot_date = r.slot_date AND s.oke = c.oke
                AND s.crew_position = c.crew_position
        ) AS free_slots
    FROM requests r JOIN crew c USING (user_id)
    WHERE c.tab_number IS NOT NULL AND strftime(day, '%d.%m.%Y') = r.slot_date
), checks AS (
    SELECT request_id, len(held) AS held_slots, len(held) >= if(crew_position = 'ИПБ', 6, 3) AS over_quota,
        list_contains(held, around[3]) AS already_booked,
        list_has_all(held, around[1:2]) OR list_has_all(held, [around[2], around[4]])
            OR list_has_all(held, around[4:5]) AS three_in_row,
        free_slots
    FROM facts
)
SELECT request_id, checks.* EXCLUDE (request_id) FROM requests LEFT JOIN checks USING (request_id)
