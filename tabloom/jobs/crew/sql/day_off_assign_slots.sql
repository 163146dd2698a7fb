-- The n-th request of each pool matched with its n-th free slot.
WITH requests AS (
    SELECT DISTINCT request_id, requested_at, slot_date, tab_number, oke, crew_position
    FROM crew_requests LEFT JOIN crew USING (user_id) WHERE kind = 'book'
), queue AS (
    SELECT *, row_number() OVER (PARTITION BY slot_date, oke, crew_position ORDER BY requested_at, request_id) AS turn
    FROM requests WHERE tab_number IS NOT NULL
), free AS (
    SELECT *, row_number() OVER (PARTITION BY slot_date, oke, crew_position ORDER BY id) AS turn
    FROM day_off WHERE tab_number IS NULL
), granted AS (
    SELECT request_id, id AS slot_id FROM queue JOIN free USING (slot_date, oke, crew_position, turn)
)
SELECT request_id, tab_number, slot_id FROM requests LEFT JOIN granted USING (request_id)
