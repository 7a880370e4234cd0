{geo},
l4 AS (SELECT w.*, c.mstart, c.hstart, c.mnext FROM w JOIN cal c USING (report_next_end) WHERE cell_level = 4),
vis AS (SELECT DISTINCT cell_id, report_next_end, time_window, client_id, mstart, hstart, mnext FROM l4),
ysum AS (
  SELECT vis.cell_id, vis.report_next_end, vis.time_window, vis.client_id,
    coalesce(sum(b.t1), 0) AS y1, coalesce(sum(b.t2), 0) AS y2, coalesce(sum(b.t3), 0) AS y3, coalesce(sum(b.t4), 0) AS y4
  FROM vis LEFT JOIN both_labels b ON b.client_id = vis.client_id AND b.mon = last_day(b.mon)
    AND b.mon >= (CASE WHEN vis.time_window = 'month' THEN vis.mstart ELSE vis.hstart END) AND b.mon < vis.mnext
  GROUP BY ALL
),
st AS (
  SELECT cell_id, report_next_end, time_window, count(*) AS u,
         sum(y1) AS s1, sum(y2) AS s2, sum(y3) AS s3, sum(y4) AS s4
  FROM ysum GROUP BY ALL
),
cnt AS (SELECT cell_id, report_next_end, time_window, count(*) AS c FROM l4 GROUP BY ALL),
full_ AS (SELECT * FROM st JOIN cnt USING (cell_id, report_next_end, time_window))
SELECT h.cell_id AS geohash_4, h.report_next_end,
  h.c::BIGINT AS pre_ftime_count_trx, h.u::BIGINT AS pre_ftime_uniq_clients,
  h.s1::BIGINT AS pre_ftime_cur_sum_target_1, h.s2::BIGINT AS pre_ftime_cur_sum_target_2,
  h.s3::BIGINT AS pre_ftime_cur_sum_target_3, h.s4::BIGINT AS pre_ftime_cur_sum_target_4,
  h.u::BIGINT AS pre_ftime_cur_uniq_clients,
  h.s1 / h.u AS pre_ftime_cur_sum_target_1__by_clients, h.s2 / h.u AS pre_ftime_cur_sum_target_2__by_clients,
  h.s3 / h.u AS pre_ftime_cur_sum_target_3__by_clients, h.s4 / h.u AS pre_ftime_cur_sum_target_4__by_clients,
  coalesce(m.c, 0)::BIGINT AS pre_mon_count_trx, coalesce(m.u, 0)::BIGINT AS pre_mon_uniq_clients,
  coalesce(m.s1, 0)::BIGINT AS pre_mon_cur_sum_target_1, coalesce(m.s2, 0)::BIGINT AS pre_mon_cur_sum_target_2,
  coalesce(m.s3, 0)::BIGINT AS pre_mon_cur_sum_target_3, coalesce(m.s4, 0)::BIGINT AS pre_mon_cur_sum_target_4,
  coalesce(m.u, 0)::BIGINT AS pre_mon_cur_uniq_clients,
  coalesce(m.s1 / m.u, 0.0) AS pre_mon_cur_sum_target_1__by_clients, coalesce(m.s2 / m.u, 0.0) AS pre_mon_cur_sum_target_2__by_clients,
  coalesce(m.s3 / m.u, 0.0) AS pre_mon_cur_sum_target_3__by_clients, coalesce(m.s4 / m.u, 0.0) AS pre_mon_cur_sum_target_4__by_clients
FROM full_ h LEFT JOIN full_ m ON m.cell_id = h.cell_id AND m.report_next_end = h.report_next_end AND m.time_window = 'month'
WHERE h.time_window = 'half_year'
