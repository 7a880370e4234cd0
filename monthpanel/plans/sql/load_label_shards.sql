SELECT client_id, mon, target_1, target_2, target_3, target_4, 'train' AS dataset FROM train_targets
UNION ALL
SELECT client_id, mon, target_1, target_2, target_3, target_4, 'test' AS dataset FROM test_targets
