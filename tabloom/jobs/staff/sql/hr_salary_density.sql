-- Gaussian density of salary per staff file, on a grid of 200 points.
WITH shapes AS (
    SELECT dataset, min(salary) AS low, max(salary) AS high, stddev_samp(salary) * pow(count(salary), -0.2) AS bandwidth
    FROM employees WHERE salary IS NOT NULL GROUP BY dataset HAVING low < high
), grid AS (
    SELECT dataset, i::INT AS point_no, low + i * (high - low) / 199 AS salary_point, bandwidth
    FROM shapes, range(200) AS points(i)
), curves AS (
    SELECT dataset, point_no, salary_point, bandwidth,
        avg(exp(-pow((salary_point - salary) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid JOIN employees USING (dataset) GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-15, 0, density) AS density) FROM curves
