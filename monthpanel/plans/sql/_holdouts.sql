hold AS (
  SELECT DISTINCT client_id, try_strptime(trim(report_next_end), '%Y-%m-%d')::DATE AS report_next_end, split
  FROM holdout_pairs
  WHERE regexp_full_match(trim(report_next_end), '\d{4}-\d{2}-\d{2}')
    AND try_strptime(trim(report_next_end), '%Y-%m-%d') IS NOT NULL
),
tr AS (
  SELECT client_id, mon, greatest(max(target_1), max(target_2), max(target_3), max(target_4)) AS is_target
  FROM train_targets GROUP BY ALL
),
cls AS (SELECT * FROM tr WHERE client_id NOT IN (SELECT client_id FROM hold))
