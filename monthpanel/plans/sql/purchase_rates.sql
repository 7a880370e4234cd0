{labels},
t AS (
  SELECT s.client_id, s.report_next_end, (s.month_end - DATE '2022-01-01') / 30.0 AS months,
    sum(h.target_1) AS s1, sum(h.target_2) AS s2, sum(h.target_3) AS s3, sum(h.target_4) AS s4
  FROM spine s JOIN labels h ON h.client_id = s.client_id AND h.mon <= s.month_end
  GROUP BY s.client_id, s.report_next_end, s.month_end
)
SELECT client_id, report_next_end,
  (s1 + s2 + s3 + s4) / months AS mean_all_target_by_per_mon,
  s1 / months AS mean_target_1_by_per_mon, s2 / months AS mean_target_2_by_per_mon,
  s3 / months AS mean_target_3_by_per_mon, s4 / months AS mean_target_4_by_per_mon
FROM t
