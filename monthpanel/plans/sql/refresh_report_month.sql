{labels}
SELECT s.client_id, s.report_next_end,
  {trailing}
FROM spine s LEFT JOIN labels h
  ON h.client_id = s.client_id AND h.mon <= s.month_end AND h.mon = last_day(h.mon)
WHERE s.report_next_end = DATE '2023-01-31'
GROUP BY s.client_id, s.report_next_end, s.month_end
