-- The distinct, complete satisfaction examples without outliers.
WITH examples AS (
    SELECT DISTINCT * EXCLUDE (id, dataset, quit) REPLACE (if(job_level = 'sinior', 'senior', job_level) AS job_level)
    FROM employees
    WHERE dataset = 'train_satisfaction'
        AND COLUMNS(['dept', 'job_level', 'workload', 'last_year_promo', 'last_year_violations']) NOT IN ('', ' ')
        AND isfinite(employment_years + supervisor_evaluation + salary + job_satisfaction_rate)
), quartiles AS (
    SELECT [quantile_cont(employment_years, [0.25, 0.75]), quantile_cont(supervisor_evaluation, [0.25, 0.75]),
        quantile_cont(salary, [0.25, 0.75]), quantile_cont(job_satisfaction_rate, [0.25, 0.75])] AS q
    FROM examples
)
SELECT examples.* FROM examples, quartiles
WHERE list_bool_and(list_transform(
    [employment_years, supervisor_evaluation, salary, job_satisfaction_rate],
    lambda x, i: x BETWEEN q[i][1] - 1.5 * (q[i][2] - q[i][1]) AND q[i][2] + 1.5 * (q[i][2] - q[i][1])
))
