-- Each holder's booked dates and the user to notify.
WITH held AS (
    SELECT tab_number, slot_date, try_strptime(slot_date, '%d.%m.%Y') AS parsed, count(*) AS slots
    FROM day_off WHERE tab_number IS NOT NULL GROUP BY ALL
)
SELECT tab_number, sum(slots)::BIGINT AS held_slots,
    coalesce(string_agg(slot_date, chr(10) ORDER BY parsed) FILTER (strftime(parsed, '%d.%m.%Y') = slot_date), '')
        AS booked_dates,
    (SELECT min(user_id) FROM crew WHERE crew.tab_number = held.tab_number) AS user_id
FROM held GROUP BY tab_number
