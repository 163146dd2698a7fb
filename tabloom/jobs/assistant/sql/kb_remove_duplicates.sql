-- The oldest row of each text.
SELECT min(id) AS id, passage, count(*) - 1 AS copies_removed FROM text_storage GROUP BY passage
