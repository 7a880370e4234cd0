{labels},
rec AS (
  SELECT s.client_id, s.report_next_end,
    {recency}
  FROM spine s JOIN labels h ON h.client_id = s.client_id AND h.mon <= s.month_end
  GROUP BY s.client_id, s.report_next_end
),
life AS (
  SELECT s.client_id, s.report_next_end, (s.month_end - DATE '2022-01-01') / 30.0 AS months,
    sum(h.target_1)::BIGINT AS s1, sum(h.target_2)::BIGINT AS s2,
    sum(h.target_3)::BIGINT AS s3, sum(h.target_4)::BIGINT AS s4
  FROM spine s JOIN labels h ON h.client_id = s.client_id AND h.mon <= s.month_end
  GROUP BY s.client_id, s.report_next_end, s.month_end
),
trail AS (
  SELECT s.client_id, s.report_next_end,
    {trailing}
  FROM spine s LEFT JOIN labels h
    ON h.client_id = s.client_id AND h.mon <= s.month_end AND h.mon = last_day(h.mon)
  GROUP BY s.client_id, s.report_next_end, s.month_end
),
zeros AS (
  SELECT client_id, mon, coalesce(mon - lag(mon) OVER (PARTITION BY client_id ORDER BY mon), 0) AS gap
  FROM labels WHERE target_1 = 0
),
inact AS (
  SELECT s.client_id, s.report_next_end,
    coalesce(max(z.gap), 0)::INTEGER AS inactivity_max_days,
    coalesce(min(z.gap), 0)::INTEGER AS inactivity_min_days,
    coalesce(avg(z.gap), 0.0) AS inactivity_mean_days,
    coalesce(median(z.gap), 0.0)::DOUBLE AS inactivity_median_days
  FROM spine s LEFT JOIN zeros z ON z.client_id = s.client_id AND z.mon <= s.month_end
  GROUP BY s.client_id, s.report_next_end
),
totals AS (
  SELECT mon,
    {totals}
  FROM flags GROUP BY mon
),
lags AS (
  SELECT c.report_next_end,
    {lags}
  FROM calendar c
  LEFT JOIN totals p ON p.mon = c.month_end
  LEFT JOIN totals pp ON pp.mon = last_day(date_trunc('month', c.month_end) - INTERVAL 1 MONTH)
)
SELECT rec.*,
  s1 AS sum_target_1_by_all_period, s2 AS sum_target_2_by_all_period,
  s3 AS sum_target_3_by_all_period, s4 AS sum_target_4_by_all_period,
  (s1 + s2 + s3 + s4)::BIGINT AS sum_all_target_by_all_period,
  CASE WHEN s1 + s2 + s3 + s4 = 0 THEN 0.0 ELSE s1 / (s1 + s2 + s3 + s4) END AS prc_target_1by_all_trgs,
  CASE WHEN s1 + s2 + s3 + s4 = 0 THEN 0.0 ELSE s2 / (s1 + s2 + s3 + s4) END AS prc_target_2by_all_trgs,
  CASE WHEN s1 + s2 + s3 + s4 = 0 THEN 0.0 ELSE s3 / (s1 + s2 + s3 + s4) END AS prc_target_3by_all_trgs,
  CASE WHEN s1 + s2 + s3 + s4 = 0 THEN 0.0 ELSE s4 / (s1 + s2 + s3 + s4) END AS prc_target_4by_all_trgs,
  (s1 + s2 + s3 + s4) / months AS mean_all_target_by_per_mon,
  s1 / months AS mean_target_1_by_per_mon, s2 / months AS mean_target_2_by_per_mon,
  s3 / months AS mean_target_3_by_per_mon, s4 / months AS mean_target_4_by_per_mon,
  trail.* EXCLUDE (client_id, report_next_end),
  inact.* EXCLUDE (client_id, report_next_end),
  lags.* EXCLUDE (report_next_end)
FROM rec
JOIN life USING (client_id, report_next_end)
JOIN trail USING (client_id, report_next_end)
JOIN inact USING (client_id, report_next_end)
JOIN lags USING (report_next_end)
