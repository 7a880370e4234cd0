WITH k AS (SELECT client_id, mon, max(target_1) AS target_1 FROM train_targets GROUP BY ALL),
neg AS (
  SELECT *, row_number() OVER (ORDER BY md5(concat_ws(chr(31), '53', client_id, mon::VARCHAR)), client_id, mon) AS rn
  FROM k WHERE target_1 = 0
)
SELECT client_id, mon, target_1 FROM k WHERE target_1 = 1
UNION ALL
SELECT client_id, mon, target_1 FROM neg WHERE rn <= 2 * (SELECT count(*) FROM k WHERE target_1 = 1)
