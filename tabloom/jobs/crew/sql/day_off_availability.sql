-- Free and taken slots per unit, position and date.
WITH pools AS (
    SELECT oke, crew_position, slot_date, try_strptime(slot_date, '%d.%m.%Y')::DATE AS parsed,
        count(*) - count(tab_number) AS free_slots, count(tab_number) AS taken_slots
    FROM day_off GROUP BY ALL
)
SELECT oke, crew_position, slot_date, if(strftime(parsed, '%d.%m.%Y') = slot_date, parsed, NULL) AS calendar_date,
    free_slots, taken_slots,
    count(calendar_date) FILTER (free_slots > 0) OVER (PARTITION BY oke, crew_position) AS dates_with_room
FROM pools
