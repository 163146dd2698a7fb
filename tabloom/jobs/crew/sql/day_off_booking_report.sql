-- The bookings that the planners see.
SELECT slot_date, oke, tab_number, surname, first_name, crew_position
FROM day_off WHERE surname <> '' AND NOT contains(coalesce(remark, ''), '1')
