-- Each user's streamed fields after their latest updates.
WITH latest AS (
    SELECT user_id, field_name, new_value, requested_at FROM crew_requests
    WHERE kind = 'set' AND field_name IN ('city', 'oke', 'crew_position', 'last_date')
    QUALIFY row_number() OVER (PARTITION BY user_id, field_name ORDER BY requested_at DESC, request_id DESC) = 1
), updates AS (
    SELECT user_id, map_from_entries(list((field_name, new_value))) AS fields, max(requested_at) AS updated_at
    FROM latest GROUP BY user_id
)
SELECT user_id,
    if(map_contains(fields, 'city'), fields['city'], city) AS city,
    if(map_contains(fields, 'oke'), fields['oke'], oke) AS oke,
    if(map_contains(fields, 'crew_position'), fields['crew_position'], crew_position) AS crew_position,
    if(map_contains(fields, 'last_date'), fields['last_date'], last_date) AS last_date,
    updated_at
FROM crew LEFT JOIN updates USING (user_id)
