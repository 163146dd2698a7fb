-- Ids and columns that each staff file shares with the test features.
WITH cells AS (
    UNPIVOT (SELECT dataset AS file, COLUMNS(*)::VARCHAR FROM employees) ON COLUMNS(* EXCLUDE file)
), files AS (
    SELECT file AS dataset, list(DISTINCT name) AS names,
        list(DISTINCT try_cast(value AS BIGINT)) FILTER (name = 'id') AS ids
    FROM cells GROUP BY file
)
SELECT o.dataset, len(o.ids) AS own_ids, len(t.ids) AS test_ids, len(list_intersect(o.ids, t.ids)) AS common_ids,
    own_ids + test_ids - common_ids AS all_ids, own_ids / all_ids AS own_share, test_ids / all_ids AS test_share,
    list_sort(list_intersect(o.ids, t.ids))[:5] AS examples,
    list_sort(list_filter(o.names, lambda n: n NOT IN t.names)) AS only_own,
    list_sort(list_filter(t.names, lambda n: n NOT IN o.names)) AS only_test
FROM files o, files t WHERE o.dataset <> 'test_features' AND t.dataset = 'test_features'
