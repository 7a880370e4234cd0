-- Shared prefix: both label files merged, one row per (client_id, mon) at the largest values.
WITH labels AS (
  SELECT client_id, mon,
         max(target_1) AS target_1, max(target_2) AS target_2,
         max(target_3) AS target_3, max(target_4) AS target_4,
         greatest(max(target_1), max(target_2), max(target_3), max(target_4)) AS is_target
  FROM (SELECT * FROM train_targets UNION ALL SELECT * FROM test_targets)
  GROUP BY client_id, mon
),
calendar AS (
  SELECT i AS m,
         last_day(DATE '2022-01-01' + to_months(i)) AS month_end,
         last_day(DATE '2022-01-01' + to_months(i + 1)) AS report_next_end
  FROM range(0, 12) t(i)
),
spine AS (
  SELECT f.client_id, c.month_end, c.report_next_end
  FROM (SELECT client_id, min(mon) AS first_mon FROM labels GROUP BY client_id) f
  JOIN calendar c ON f.first_mon <= c.month_end),
flags AS (
  SELECT client_id, mon, target_1, target_2, target_3, target_4, is_target,
    greatest(target_1, target_2) AS is_target_1_2, greatest(target_1, target_3) AS is_target_1_3,
    greatest(target_1, target_4) AS is_target_1_4, greatest(target_2, target_3) AS is_target_2_3,
    greatest(target_2, target_4) AS is_target_2_4, greatest(target_3, target_4) AS is_target_3_4,
    greatest(target_1, target_2, target_3) AS is_target_123, greatest(target_1, target_2, target_4) AS is_target_124,
    greatest(target_1, target_3, target_4) AS is_target_134, greatest(target_2, target_3, target_4) AS is_target_234,
    least(target_1, target_2) AS is_target_1_and_2, least(target_1, target_3) AS is_target_1_and_3,
    least(target_1, target_4) AS is_target_1_and_4, least(target_2, target_3) AS is_target_2_and_3,
    least(target_2, target_4) AS is_target_2_and_4, least(target_3, target_4) AS is_target_3_and_4,
    target_1 + target_2 + target_3 + target_4 AS is_target_cnt
  FROM labels
)
