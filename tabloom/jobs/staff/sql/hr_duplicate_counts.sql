-- Repeated rows per staff file.
WITH staff AS (
    SELECT dataset, id, (dept, job_level, workload, employment_years, last_year_promo, last_year_violations,
        supervisor_evaluation, salary, job_satisfaction_rate, quit) AS content
    FROM employees
)
SELECT dataset, count(*) AS total_rows, count(*) - count(DISTINCT (id, content)) AS repeated_rows,
    count(*) - count(DISTINCT content) AS repeated_without_id, count(*) - count(DISTINCT id) AS repeated_ids
FROM staff GROUP BY dataset
