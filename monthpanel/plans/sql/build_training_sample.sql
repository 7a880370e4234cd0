WITH {holdouts},
neg AS (
  SELECT *, row_number() OVER (ORDER BY md5(concat_ws(chr(31), '53', client_id, mon::VARCHAR)), client_id, mon) AS rn
  FROM cls WHERE is_target = 0
)
SELECT client_id, mon AS report_next_end, 'any_1_class' AS type FROM cls WHERE is_target = 1
UNION ALL
SELECT client_id, mon, 'random_0_class' FROM neg WHERE rn <= 2 * (SELECT count(*) FROM cls WHERE is_target = 1)
UNION ALL
SELECT client_id, report_next_end, split FROM hold
UNION ALL
SELECT client_id, last_day(date_trunc('month', max(mon)) + INTERVAL 1 MONTH), 'submit' FROM test_targets GROUP BY client_id
