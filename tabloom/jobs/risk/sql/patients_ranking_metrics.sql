-- ROC-AUC from mean ranks, and average precision as the mean precision at each positive.
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (row_id, id, age, bmi, gender) FROM patients WHERE heart_attack_risk IN (0, 1))
    ON COLUMNS(* EXCLUDE heart_attack_risk) INTO NAME feature VALUE x
), ranked AS (
    SELECT feature, heart_attack_risk = 1 AS positive,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        avg(heart_attack_risk) OVER (PARTITION BY feature ORDER BY x DESC) AS precision_here
    FROM cells WHERE isfinite(x) WINDOW rising AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
    (avg(mean_rank) FILTER (positive) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
    if(negatives > 0, avg(precision_here) FILTER (positive), NULL) AS average_precision
FROM ranked GROUP BY feature
