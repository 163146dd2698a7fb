WITH staff AS (
    SELECT dept, salary, if(workload IN ('', ' '), NULL, workload) AS workload,
        if(job_level = 'sinior', 'senior', job_level) AS job_level
    FROM employees
    WHERE dataset = 'train_quit' AND dept NOT IN ('', ' ')
), cells AS (
    SELECT dept, job_level AS level, salary, workload FROM staff WHERE job_level IN ('junior', 'middle', 'senior')
    UNION ALL SELECT dept, 'all', salary, workload FROM staff
), salaries AS (
    SELECT dept, level, salary::HUGEINT AS salary, count(*) AS n FROM cells WHERE salary IS NOT NULL GROUP BY ALL
), inequality AS (
    SELECT dept, level, sum(a.n * b.n * abs(a.salary - b.salary)) / nullif(2 * sum(a.n * b.n * b.salary), 0) AS gini
    FROM salaries AS a JOIN salaries AS b USING (dept, level)
    GROUP BY ALL
), leaders AS (
    SELECT dept, level, workload FROM cells WHERE workload IS NOT NULL GROUP BY dept, level, workload
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY dept, level)
), usual AS (
    SELECT dept, level, string_agg(workload, '|' ORDER BY workload) AS workload FROM leaders GROUP BY ALL
)
SELECT dept,
    max(gini) FILTER (level = 'junior') AS junior_gini,
    max(gini) FILTER (level = 'middle') AS middle_gini,
    max(gini) FILTER (level = 'senior') AS senior_gini,
    max(gini) FILTER (level = 'all') AS all_gini,
    max(workload) FILTER (level = 'junior') AS junior_workload,
    max(workload) FILTER (level = 'middle') AS middle_workload,
    max(workload) FILTER (level = 'senior') AS senior_workload,
    max(workload) FILTER (level = 'all') AS all_workload
FROM (SELECT DISTINCT dept, level FROM cells)
LEFT JOIN inequality USING (dept, level)
LEFT JOIN usual USING (dept, level)
GROUP BY dept
