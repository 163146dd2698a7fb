-- Staff features filled, scaled and encoded into one vector.
WITH staff AS (
    SELECT dataset, id, employment_years, supervisor_evaluation, salary,
        nullif(nullif(COLUMNS(['dept', 'job_level', 'workload', 'last_year_promo', 'last_year_violations']), ''), ' ')
    FROM (SELECT * REPLACE (if(job_level = 'sinior', 'senior', job_level) AS job_level) FROM employees)
    WHERE dataset IN ('train_satisfaction', 'test_features')
), train AS (
    FROM staff WHERE dataset = 'train_satisfaction'
), modes AS (
    SELECT name, value FROM (UNPIVOT train ON dept, job_level, workload, last_year_promo, last_year_violations)
    GROUP BY name, value QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1
), filled AS (
    SELECT dataset, id,
        coalesce(employment_years, (SELECT median(employment_years) FROM train)) AS years,
        coalesce(supervisor_evaluation, (SELECT median(supervisor_evaluation) FROM train)) AS mark,
        coalesce(salary, (SELECT median(salary) FROM train)) AS pay,
        coalesce(dept, usual['dept']) AS dept,
        coalesce(workload, usual['workload']) AS workload,
        coalesce(job_level, usual['job_level']) AS job_level,
        coalesce(last_year_promo, usual['last_year_promo']) AS promo,
        coalesce(last_year_violations, usual['last_year_violations']) AS violations
    FROM staff, (SELECT map_from_entries(list((name, value))) AS usual FROM modes)
), fitted AS (
    SELECT [avg(years), avg(mark), avg(pay)] AS means, [stddev_pop(years), stddev_pop(mark), stddev_pop(pay)] AS stds,
        list_sort(list(DISTINCT dept))[2:] AS depts
    FROM filled WHERE dataset = 'train_satisfaction'
)
SELECT dataset, id,
    list_transform([years, mark, pay], lambda x, i: (x - means[i]) / if(stds[i] = 0, 1, stds[i]))
    || list_transform(depts, lambda known: (known = dept)::DOUBLE)
    || list_transform(
        [list_position(['low', 'medium', 'high'], workload), list_position(['junior', 'middle', 'senior'], job_level),
            list_position(['no', 'yes'], promo), list_position(['yes', 'no'], violations)],
        lambda place: (coalesce(place, 0) - 1)::DOUBLE
    ) AS features
FROM filled, fitted
