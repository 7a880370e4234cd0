WITH {holdouts},
flag AS (
  SELECT c.*, c.is_target = 0 AND EXISTS (
      SELECT 1 FROM tr l WHERE l.client_id = c.client_id AND l.is_target = 1 AND l.mon = last_day(l.mon)
        AND (l.mon = last_day(date_trunc('month', c.mon) + INTERVAL 1 MONTH)
             OR l.mon = last_day(date_trunc('month', c.mon) + INTERVAL 2 MONTH))) AS hard
  FROM cls c
),
other AS (
  SELECT *, row_number() OVER (ORDER BY md5(concat_ws(chr(31), '53', client_id, mon::VARCHAR)), client_id, mon) AS rn
  FROM flag WHERE is_target = 0 AND NOT hard
)
SELECT client_id, mon AS report_next_end, 'any_1_class' AS type FROM flag WHERE is_target = 1
UNION ALL SELECT client_id, mon, 'hard_0_class' FROM flag WHERE hard
UNION ALL SELECT client_id, mon, 'random_0_class' FROM other WHERE rn <= 30000
UNION ALL SELECT client_id, report_next_end, split FROM hold
