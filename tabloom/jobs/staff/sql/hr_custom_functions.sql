-- The trimmed mean salary per folded department and level.
WITH folded AS (
    SELECT nullif(lower(trim(dept, ' ')), '') AS dept, nullif(lower(trim(job_level, ' ')), '') AS job_level, salary
    FROM employees WHERE dataset = 'train_quit' AND salary IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (w ORDER BY salary) AS place, count(*) OVER w AS n
    FROM folded WINDOW w AS (PARTITION BY dept, job_level)
)
SELECT dept, job_level, count(*) AS headcount,
    avg(salary) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_salary
FROM ranked GROUP BY ALL
