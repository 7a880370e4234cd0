WITH tr AS (SELECT DISTINCT client_id FROM train_targets),
te AS (SELECT DISTINCT client_id FROM test_targets),
va AS (SELECT DISTINCT client_id FROM holdout_pairs WHERE split = 'val'),
ht AS (SELECT DISTINCT client_id FROM holdout_pairs WHERE split = 'test'),
ho AS (SELECT client_id FROM va UNION SELECT client_id FROM ht)
SELECT 'train_test' AS check_name, client_id FROM (SELECT client_id FROM tr INTERSECT SELECT client_id FROM te)
UNION ALL SELECT 'val_test', client_id FROM (SELECT client_id FROM va INTERSECT SELECT client_id FROM ht)
UNION ALL SELECT 'holdout_scoring', client_id FROM (SELECT client_id FROM ho INTERSECT SELECT client_id FROM te)
UNION ALL SELECT 'holdout_not_train', client_id FROM (SELECT client_id FROM ho EXCEPT SELECT client_id FROM tr)
