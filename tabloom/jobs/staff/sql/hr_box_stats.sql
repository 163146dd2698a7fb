-- Box plot numbers of salary per level and workload.
WITH staff AS (
    SELECT CASE WHEN job_level = 'sinior' THEN 'senior' WHEN job_level NOT IN ('', ' ') THEN job_level END AS job_level,
        if(workload IN ('', ' '), NULL, workload) AS workload, salary
    FROM employees WHERE dataset = 'train_satisfaction' AND salary IS NOT NULL
), boxed AS (
    SELECT *, quantile_cont(salary, 0.25) OVER w AS q1, quantile_cont(salary, 0.5) OVER w AS median,
        quantile_cont(salary, 0.75) OVER w AS q3,
        salary BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM staff WINDOW w AS (PARTITION BY job_level, workload)
)
SELECT job_level, workload, count(*) AS n, q1, median, q3, min(salary) FILTER (inside) AS low_whisker,
    max(salary) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outliers
FROM boxed GROUP BY ALL
