SELECT client_id, mon, count(*)::BIGINT AS copies,
       count(DISTINCT (target_1, target_2, target_3, target_4))::BIGINT AS variants,
       count(DISTINCT dataset) > 1 AS in_both
FROM (SELECT *, 'train' AS dataset FROM train_targets UNION ALL SELECT *, 'test' AS dataset FROM test_targets)
GROUP BY client_id, mon
HAVING count(*) > 1
