{labels},
totals AS (
  SELECT mon,
    {totals}
  FROM flags GROUP BY mon
)
SELECT c.report_next_end,
  {lags}
FROM calendar c
LEFT JOIN totals p ON p.mon = c.month_end
LEFT JOIN totals pp ON pp.mon = last_day(date_trunc('month', c.month_end) - INTERVAL 1 MONTH)
