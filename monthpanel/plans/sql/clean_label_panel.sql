SELECT client_id, mon,
       max(target_1) AS target_1, max(target_2) AS target_2,
       max(target_3) AS target_3, max(target_4) AS target_4,
       greatest(max(target_1), max(target_2), max(target_3), max(target_4)) AS is_target,
       CASE WHEN count(DISTINCT dataset) > 1 THEN 'both' ELSE min(dataset) END AS dataset
FROM (SELECT *, 'train' AS dataset FROM train_targets UNION ALL SELECT *, 'test' AS dataset FROM test_targets)
GROUP BY client_id, mon
