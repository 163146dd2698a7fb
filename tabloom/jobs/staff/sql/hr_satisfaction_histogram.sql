-- Density histograms of satisfaction for leavers and stayers.
WITH pairs AS (
    SELECT q.quit, s.job_satisfaction_rate AS x
    FROM employees s JOIN employees q USING (id)
    WHERE s.dataset = 'test_satisfaction' AND isfinite(s.job_satisfaction_rate)
        AND q.dataset = 'test_quit' AND q.quit IN ('yes', 'no')
), ranges AS (
    SELECT quit, if(min(x) = max(x), min(x) - 0.5, min(x)) AS low, if(min(x) = max(x), 1, max(x) - min(x)) / 20 AS width
    FROM pairs GROUP BY quit
)
SELECT quit, k::INT AS bin_no, low + (k - 1) * width AS low_edge, low + k * width AS high_edge,
    count(*) FILTER (k = least(20, 1 + floor((x - low) / width + 1e-9))) AS headcount,
    headcount / (count(*) * width) AS density
FROM pairs JOIN ranges USING (quit), range(1, 21) AS bins(k) GROUP BY quit, k, low, width
