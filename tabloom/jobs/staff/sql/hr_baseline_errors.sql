-- Errors of always predicting the mean training satisfaction.
WITH rated AS (
    SELECT dataset, job_satisfaction_rate AS y,
        avg(job_satisfaction_rate) FILTER (dataset = 'train_satisfaction') OVER () AS prediction
    FROM employees WHERE dataset IN ('train_satisfaction', 'test_satisfaction') AND isfinite(job_satisfaction_rate)
)
SELECT dataset, count(*) AS n, prediction, avg(abs(y - prediction)) AS mae,
    100 * avg(if(y = prediction, 0, abs(y - prediction) / ((abs(y) + abs(prediction)) / 2))) AS smape
FROM rated GROUP BY ALL
