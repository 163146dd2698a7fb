-- Summaries of the numeric staff columns per file and cohort.
WITH cohorts AS (
    SELECT *, 'all' AS cohort FROM employees UNION ALL SELECT *, quit FROM employees WHERE quit IN ('yes', 'no')
), cells AS (
    UNPIVOT cohorts ON employment_years, supervisor_evaluation, salary, job_satisfaction_rate INTO NAME feature VALUE x
)
SELECT dataset, cohort, feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM cells WHERE isfinite(x) GROUP BY ALL
