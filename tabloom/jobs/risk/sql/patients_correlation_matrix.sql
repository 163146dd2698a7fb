-- Pairwise-complete Pearson correlation of the numeric patient columns.
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (id, age, bmi, gender) FROM patients) ON COLUMNS(* EXCLUDE row_id) INTO NAME name VALUE x
), finite AS (
    FROM cells WHERE isfinite(x)
)
SELECT a.name AS col_a, b.name AS col_b, count(*) AS n,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM finite a JOIN finite b USING (row_id) GROUP BY ALL
