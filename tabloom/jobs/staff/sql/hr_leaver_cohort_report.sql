-- Quit share and the means of leavers and stayers per department and level.
-- Sums are scaled before the division, so that a tie at the last decimal is exact.
WITH staff AS (
    SELECT * REPLACE (if(job_level = 'sinior', 'senior', job_level) AS job_level)
    FROM employees
    WHERE dataset = 'train_quit' AND quit IN ('yes', 'no') AND dept NOT IN ('', ' ') AND job_level NOT IN ('', ' ')
), workloads AS (
    SELECT dept, job_level, quit, workload FROM staff WHERE workload NOT IN ('', ' ')
    GROUP BY dept, job_level, quit, workload
    QUALIFY row_number() OVER (PARTITION BY dept, job_level, quit ORDER BY count(*) DESC, workload) = 1
), means AS (
    SELECT dept, job_level, quit, count(*) AS n,
        round_even(100 * sum(employment_years) / count(employment_years), 0) / 100 AS years,
        round_even(100 * sum(supervisor_evaluation) / count(supervisor_evaluation), 0) / 100 AS evaluation,
        round_even(100 * count(*) FILTER (last_year_promo = 'yes') / count(*), 0) / 100 AS promo,
        round_even(100 * count(*) FILTER (last_year_violations = 'yes') / count(*), 0) / 100 AS violations
    FROM staff GROUP BY ALL
), sides AS (
    SELECT * FROM means LEFT JOIN workloads USING (dept, job_level, quit)
)
SELECT dept, job_level, coalesce(l.n, 0) + coalesce(s.n, 0) AS headcount,
    round_even(1000 * coalesce(l.n, 0) / headcount, 0) / 10 AS quit_pct,
    l.years AS leaver_years, s.years AS stayer_years,
    l.evaluation AS leaver_evaluation, s.evaluation AS stayer_evaluation,
    l.promo AS leaver_promo, s.promo AS stayer_promo,
    l.violations AS leaver_violations, s.violations AS stayer_violations,
    l.workload AS leaver_workload, s.workload AS stayer_workload
FROM (FROM sides WHERE quit = 'yes') l FULL JOIN (FROM sides WHERE quit = 'no') s USING (dept, job_level)
