-- The numeric staff features under four scalings fitted on the training file.
WITH cells AS (
    SELECT dataset, id, unnest(['employment_years', 'supervisor_evaluation', 'salary']) AS feature,
        unnest([employment_years, supervisor_evaluation, salary]) AS x
    FROM employees WHERE dataset IN ('train_satisfaction', 'test_features')
), fitted AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS low, max(x) - min(x) AS span,
        quantile_cont(x, 0.5) AS middle, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, max(abs(x)) AS peak
    FROM cells WHERE dataset = 'train_satisfaction' GROUP BY feature
)
SELECT dataset, id, feature, x AS raw_value, (x - mean) / if(std = 0, 1, std) AS z_score,
    (x - low) / if(span = 0, 1, span) AS minmax, (x - middle) / if(iqr = 0, 1, iqr) AS robust,
    x / if(peak = 0, 1, peak) AS maxabs
FROM cells LEFT JOIN fitted USING (feature)
