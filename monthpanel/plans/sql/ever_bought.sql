SELECT client_id, max(target_1) AS ever_target_1, max(target_2) AS ever_target_2,
       max(target_3) AS ever_target_3, max(target_4) AS ever_target_4,
       greatest(max(target_1), max(target_2), max(target_3), max(target_4)) AS ever_is_target
FROM (SELECT * FROM train_targets UNION ALL SELECT * FROM test_targets)
GROUP BY client_id
