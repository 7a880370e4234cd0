WITH v AS (
  SELECT client_id, event_time, 4 AS cell_level, geohash_4::BIGINT AS cell_id FROM geo_events WHERE geohash_4 IS NOT NULL
  UNION ALL SELECT client_id, event_time, 5, geohash_5::BIGINT FROM geo_events WHERE geohash_5 IS NOT NULL
  UNION ALL SELECT client_id, event_time, 6, geohash_6::BIGINT FROM geo_events WHERE geohash_6 IS NOT NULL
),
cal AS (
  SELECT make_date(2022, i::INT + 1, 1)::TIMESTAMP AS mstart,
         make_date(2022, i::INT + 1, 1)::TIMESTAMP + INTERVAL 1 MONTH AS mnext,
         make_date(2022, i::INT + 1, 1)::TIMESTAMP - INTERVAL 5 MONTH AS hstart,
         last_day(make_date(2022, i::INT + 1, 1))::TIMESTAMP AS e,
         last_day(make_date(2022, i::INT + 1, 1)) AS month_end,
         last_day(make_date(2022, i::INT + 1, 1) + INTERVAL 1 MONTH) AS report_next_end
  FROM range(0, 12) t(i)
),
w AS (
  SELECT v.*, c.report_next_end, c.month_end, 'month' AS time_window
  FROM v JOIN cal c ON v.event_time >= c.mstart AND v.event_time < c.mnext
  UNION ALL
  SELECT v.*, c.report_next_end, c.month_end, 'half_year'
  FROM v JOIN cal c ON v.event_time >= c.hstart AND v.event_time < c.mnext
),
train AS (
  SELECT client_id, mon, max(target_1) t1, max(target_2) t2, max(target_3) t3, max(target_4) t4
  FROM train_targets GROUP BY ALL
),
both_labels AS (
  SELECT client_id, mon, max(target_1) t1, max(target_2) t2, max(target_3) t3, max(target_4) t4
  FROM (SELECT * FROM train_targets UNION ALL SELECT * FROM test_targets) GROUP BY ALL
)
