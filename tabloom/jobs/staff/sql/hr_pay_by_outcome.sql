-- Salary statistics per department and outcome, without outlying salaries.
WITH staff AS (
    SELECT if(dept IN ('', ' '), NULL, dept) AS dept, quit, salary,
        quantile_cont(salary, 0.25) OVER () AS q1, quantile_cont(salary, 0.75) OVER () AS q3
    FROM employees WHERE dataset = 'train_quit' AND quit IN ('yes', 'no')
)
SELECT dept, quit, count(*) AS headcount, avg(salary) AS mean_salary, median(salary) AS median_salary,
    stddev_samp(salary) AS std_salary
FROM staff WHERE salary BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) GROUP BY ALL
