-- Every value of the discrete features with its count and share in each split.
WITH splits AS (
    SELECT unnest(['train_satisfaction', 'train_quit', 'test_features']) AS dataset
), cells AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (id, salary, job_satisfaction_rate, quit))::VARCHAR
        FROM employees WHERE dataset IN (FROM splits)
    ) ON COLUMNS(* EXCLUDE dataset) INTO NAME feature VALUE feature_value
), counts AS (
    SELECT feature, feature_value, s.dataset, count(*) FILTER (c.dataset = s.dataset) AS headcount
    FROM cells c, splits s GROUP BY ALL
)
SELECT *, headcount / nullif(sum(headcount) OVER (PARTITION BY feature, dataset), 0) AS value_share FROM counts
