{geo},
l4 AS (SELECT * FROM w WHERE cell_level = 4 AND time_window = 'month'),
per_cell AS (SELECT client_id, report_next_end, month_end, cell_id, count(*) AS n FROM l4 GROUP BY ALL),
mode AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id, report_next_end ORDER BY n DESC, cell_id) AS rk FROM per_cell)
  WHERE rk = 1
),
vis AS (SELECT DISTINCT cell_id, report_next_end, month_end, client_id FROM l4),
cellstat AS (
  SELECT vis.cell_id, vis.report_next_end, count(*) AS u,
    sum(coalesce(b.t1, 0)) AS s1, sum(coalesce(b.t2, 0)) AS s2, sum(coalesce(b.t3, 0)) AS s3, sum(coalesce(b.t4, 0)) AS s4
  FROM vis LEFT JOIN both_labels b ON b.client_id = vis.client_id AND b.mon = vis.month_end
  GROUP BY ALL
),
cellcnt AS (SELECT cell_id, report_next_end, count(*) AS c FROM l4 GROUP BY ALL)
SELECT m.client_id, m.report_next_end, m.cell_id AS mode_geohash_4, cc.c::BIGINT AS count_trx, cs.u::BIGINT AS uniq_clients,
  cs.s1::BIGINT AS cur_sum_target_1, cs.s2::BIGINT AS cur_sum_target_2, cs.s3::BIGINT AS cur_sum_target_3,
  cs.s4::BIGINT AS cur_sum_target_4,
  cs.s1 / cs.u AS cur_sum_target_1__by_clients, cs.s2 / cs.u AS cur_sum_target_2__by_clients,
  cs.s3 / cs.u AS cur_sum_target_3__by_clients, cs.s4 / cs.u AS cur_sum_target_4__by_clients
FROM mode m JOIN cellstat cs ON cs.cell_id = m.cell_id AND cs.report_next_end = m.report_next_end
JOIN cellcnt cc ON cc.cell_id = m.cell_id AND cc.report_next_end = m.report_next_end
