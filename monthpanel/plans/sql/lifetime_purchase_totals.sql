{labels},
t AS (
  SELECT s.client_id, s.report_next_end,
    sum(h.target_1)::BIGINT AS s1, sum(h.target_2)::BIGINT AS s2,
    sum(h.target_3)::BIGINT AS s3, sum(h.target_4)::BIGINT AS s4
  FROM spine s JOIN labels h ON h.client_id = s.client_id AND h.mon <= s.month_end
  GROUP BY s.client_id, s.report_next_end
)
SELECT client_id, report_next_end,
  s1 AS sum_target_1_by_all_period, s2 AS sum_target_2_by_all_period,
  s3 AS sum_target_3_by_all_period, s4 AS sum_target_4_by_all_period,
  (s1 + s2 + s3 + s4)::BIGINT AS sum_all_target_by_all_period,
  CASE WHEN s1 + s2 + s3 + s4 = 0 THEN 0.0 ELSE s1 / (s1 + s2 + s3 + s4) END AS prc_target_1by_all_trgs,
  CASE WHEN s1 + s2 + s3 + s4 = 0 THEN 0.0 ELSE s2 / (s1 + s2 + s3 + s4) END AS prc_target_2by_all_trgs,
  CASE WHEN s1 + s2 + s3 + s4 = 0 THEN 0.0 ELSE s3 / (s1 + s2 + s3 + s4) END AS prc_target_3by_all_trgs,
  CASE WHEN s1 + s2 + s3 + s4 = 0 THEN 0.0 ELSE s4 / (s1 + s2 + s3 + s4) END AS prc_target_4by_all_trgs
FROM t
