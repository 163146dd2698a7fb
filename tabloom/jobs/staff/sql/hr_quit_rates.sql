-- The percentage of leavers and stayers per value of each text feature.
WITH cells AS (
    UNPIVOT (
        SELECT quit, dept, if(job_level = 'sinior', 'senior', job_level) AS job_level, workload,
            last_year_promo, last_year_violations
        FROM employees WHERE dataset = 'train_quit' AND quit IN ('yes', 'no')
    ) ON COLUMNS(* EXCLUDE quit) INTO NAME feature VALUE feature_value
)
SELECT feature, feature_value, count(*) AS headcount,
    round_even(1000 * count(*) FILTER (quit = 'yes') / count(*), 0) / 10 AS quit_pct,
    round_even(1000 * count(*) FILTER (quit = 'no') / count(*), 0) / 10 AS stay_pct
FROM cells WHERE feature_value NOT IN ('', ' ') GROUP BY ALL
