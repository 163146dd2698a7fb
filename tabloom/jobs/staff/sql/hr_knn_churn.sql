-- Votes of the 14 nearest training employees and their ties, by comparing every pair.
WITH points AS (
    SELECT row_number() OVER () AS row_no, dataset, id, employment_years AS a, supervisor_evaluation AS b, salary AS c,
        CASE quit WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label
    FROM employees WHERE employment_years + supervisor_evaluation + salary IS NOT NULL
), train AS (
    SELECT *, coalesce(nullif(stddev_pop(a) OVER (), 0), 1) AS sa, coalesce(nullif(stddev_pop(b) OVER (), 0), 1) AS sb,
        coalesce(nullif(stddev_pop(c) OVER (), 0), 1) AS sc
    FROM points WHERE dataset = 'train_quit' AND label IS NOT NULL
), gaps AS (
    SELECT q.row_no, q.id, t.label, abs(q.a - t.a) / sa AS da, abs(q.b - t.b) / sb AS db, abs(q.c - t.c) / sc AS dc
    FROM points q, train t WHERE q.dataset = 'test_features'
), distances AS NOT MATERIALIZED (
    SELECT row_no, id, label, metric, if(metric = 'euclidean', sqrt(da * da + db * db + dc * dc), da + db + dc) AS d
    FROM gaps, (VALUES ('euclidean'), ('manhattan')) AS metrics(metric)
), radii AS (
    SELECT row_no, metric, list_max(min(d, 14)) + 1e-9 AS radius FROM distances GROUP BY ALL
)
SELECT id, metric, count(*) AS neighbours, avg(label) AS uniform_probability,
    coalesce(avg(label) FILTER (d = 0), sum(label / nullif(d, 0)) / sum(1 / nullif(d, 0))) AS weighted_probability
FROM distances JOIN radii USING (row_no, metric) WHERE d <= radius GROUP BY row_no, id, metric
