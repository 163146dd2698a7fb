-- Text values that have another spelling differing only in case or padding.
WITH cells AS (
    UNPIVOT employees ON dataset, dept, job_level, workload, last_year_promo, last_year_violations, quit
    INTO NAME feature VALUE spelling
)
SELECT feature, lower(trim(spelling, ' ')) AS folded, spelling,
    count(*) OVER (PARTITION BY feature, lower(trim(spelling, ' '))) AS spellings
FROM (SELECT DISTINCT feature, spelling FROM cells) QUALIFY spellings > 1
