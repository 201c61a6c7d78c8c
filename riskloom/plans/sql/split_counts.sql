-- How often each fold's model in the caller's `nodes` splits on each feature of its `cells`.
SELECT fold, feature, count(node) AS importance
FROM (SELECT feature, unnest([1, 2, 3, 4, 5]) AS fold FROM (SELECT DISTINCT feature FROM cells))
LEFT JOIN (FROM nodes WHERE left_child != -1) USING (fold, feature)
GROUP BY fold, feature
