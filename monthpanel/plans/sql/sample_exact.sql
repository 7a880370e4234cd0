-- The seeded hash order of the keys, first 1000.
SELECT client_id, mon FROM (SELECT DISTINCT client_id, mon FROM train_targets)
ORDER BY md5(concat_ws(chr(31), '53', client_id, mon::VARCHAR)), client_id, mon
LIMIT 1000
