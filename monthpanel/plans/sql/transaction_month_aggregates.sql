WITH n AS (
  SELECT t.client_id, t.event_type, last_day(t.event_time::DATE + INTERVAL 0 DAY) AS month_end,
         t.amount * (CASE WHEN t.currency = 11 THEN 1.0 WHEN t.currency IN (1, 14) THEN 70.0 ELSE 20.0 END)
           * p.cumulative_inflation AS a
  FROM bank_trx t
  JOIN price_index p ON p.year = year(t.event_time) AND p.month = month(t.event_time)
  WHERE t.amount IS NOT NULL AND NOT isnan(t.amount)
)
SELECT client_id, last_day(month_end + INTERVAL 1 DAY) AS report_next_end, event_type, count(*)::BIGINT AS cnt_amount,
       sum(a) AS sum_amount, avg(a) AS mean_amount, coalesce(stddev_samp(a), 0) AS std_amount
FROM n GROUP BY ALL
