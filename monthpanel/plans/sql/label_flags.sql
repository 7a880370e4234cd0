{labels}
SELECT client_id, mon, is_target,
  CASE WHEN target_1 = 1 OR target_2 = 1 THEN 1 ELSE 0 END AS is_target_1_2,
  CASE WHEN target_1 = 1 OR target_3 = 1 THEN 1 ELSE 0 END AS is_target_1_3,
  CASE WHEN target_1 = 1 OR target_4 = 1 THEN 1 ELSE 0 END AS is_target_1_4,
  CASE WHEN target_2 = 1 OR target_3 = 1 THEN 1 ELSE 0 END AS is_target_2_3,
  CASE WHEN target_2 = 1 OR target_4 = 1 THEN 1 ELSE 0 END AS is_target_2_4,
  CASE WHEN target_3 = 1 OR target_4 = 1 THEN 1 ELSE 0 END AS is_target_3_4,
  CASE WHEN target_1 + target_2 + target_3 > 0 THEN 1 ELSE 0 END AS is_target_123,
  CASE WHEN target_1 + target_2 + target_4 > 0 THEN 1 ELSE 0 END AS is_target_124,
  CASE WHEN target_1 + target_3 + target_4 > 0 THEN 1 ELSE 0 END AS is_target_134,
  CASE WHEN target_2 + target_3 + target_4 > 0 THEN 1 ELSE 0 END AS is_target_234,
  CASE WHEN target_1 = 1 AND target_2 = 1 THEN 1 ELSE 0 END AS is_target_1_and_2,
  CASE WHEN target_1 = 1 AND target_3 = 1 THEN 1 ELSE 0 END AS is_target_1_and_3,
  CASE WHEN target_1 = 1 AND target_4 = 1 THEN 1 ELSE 0 END AS is_target_1_and_4,
  CASE WHEN target_2 = 1 AND target_3 = 1 THEN 1 ELSE 0 END AS is_target_2_and_3,
  CASE WHEN target_2 = 1 AND target_4 = 1 THEN 1 ELSE 0 END AS is_target_2_and_4,
  CASE WHEN target_3 = 1 AND target_4 = 1 THEN 1 ELSE 0 END AS is_target_3_and_4,
  CASE WHEN target_1 + target_2 + target_3 = 2 THEN 1 ELSE 0 END AS is_target_and_123,
  CASE WHEN target_1 + target_2 + target_4 = 2 THEN 1 ELSE 0 END AS is_target_and_124,
  CASE WHEN target_1 + target_3 + target_4 = 2 THEN 1 ELSE 0 END AS is_target_and_134,
  CASE WHEN target_2 + target_3 + target_4 = 2 THEN 1 ELSE 0 END AS is_target_and_234,
  (target_1 + target_2 + target_3 + target_4)::INTEGER AS is_target_cnt
FROM labels
