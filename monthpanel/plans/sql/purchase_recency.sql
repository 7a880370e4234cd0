{labels}
SELECT s.client_id, s.report_next_end,
  {recency}
FROM spine s JOIN labels h ON h.client_id = s.client_id AND h.mon <= s.month_end
GROUP BY s.client_id, s.report_next_end
