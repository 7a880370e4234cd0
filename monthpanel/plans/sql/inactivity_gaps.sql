{labels},
zeros AS (
  SELECT client_id, mon,
         coalesce(mon - lag(mon) OVER (PARTITION BY client_id ORDER BY mon), 0) AS gap
  FROM labels WHERE target_1 = 0
)
SELECT s.client_id, s.report_next_end,
  coalesce(max(z.gap), 0)::INTEGER AS inactivity_max_days,
  coalesce(min(z.gap), 0)::INTEGER AS inactivity_min_days,
  coalesce(avg(z.gap), 0.0) AS inactivity_mean_days,
  coalesce(median(z.gap), 0.0)::DOUBLE AS inactivity_median_days
FROM spine s LEFT JOIN zeros z ON z.client_id = s.client_id AND z.mon <= s.month_end
GROUP BY s.client_id, s.report_next_end
