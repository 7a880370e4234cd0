{geo},
lw AS (
  SELECT v.*, c.report_next_end, 'month' AS time_window
  FROM v JOIN cal c ON v.event_time >= c.mstart AND v.event_time <= c.e
  UNION ALL
  SELECT v.*, c.report_next_end, 'half_year'
  FROM v JOIN cal c ON v.event_time >= (c.e - INTERVAL 6 MONTH - INTERVAL 1 DAY) AND v.event_time <= c.e
)
SELECT cell_level::INTEGER AS cell_level, cell_id, report_next_end, time_window,
       count(*)::BIGINT AS count_trx, count(DISTINCT client_id)::BIGINT AS uniq_clients
FROM lw GROUP BY ALL
