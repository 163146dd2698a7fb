-- The ANOVA F of each numeric feature between the two classes, and the best nine.
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (row_id, id, age, bmi, gender) FROM patients WHERE heart_attack_risk IN (0, 1))
    ON COLUMNS(* EXCLUDE heart_attack_risk) INTO NAME feature VALUE x
), centred AS (
    SELECT feature, x, avg(x) OVER (PARTITION BY feature) AS overall,
        avg(x) OVER (PARTITION BY feature, heart_attack_risk) AS own
    FROM cells WHERE isfinite(x)
), scores AS (
    SELECT feature, count(*) AS n, sum(pow(own - overall, 2)) * (n - 2) / nullif(sum(pow(x - own, 2)), 0) AS f_stat
    FROM centred GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY f_stat DESC NULLS LAST, feature)::INT AS feature_rank,
    feature_rank <= 9 AND f_stat IS NOT NULL AS selected
FROM scores
