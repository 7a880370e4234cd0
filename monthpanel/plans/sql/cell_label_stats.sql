{geo},
vis AS (
  SELECT DISTINCT w.cell_level, w.cell_id, w.report_next_end, w.month_end, w.client_id
  FROM w WHERE time_window = 'month'
),
y AS (
  SELECT vis.*, coalesce(t.t1, 0) AS y1, coalesce(t.t2, 0) AS y2, coalesce(t.t3, 0) AS y3, coalesce(t.t4, 0) AS y4
  FROM vis LEFT JOIN train t ON t.client_id = vis.client_id AND t.mon = vis.month_end
),
visits AS (
  SELECT cell_level, cell_id, report_next_end, count(*) AS count_trx FROM w WHERE time_window = 'month' GROUP BY ALL
),
s AS (
  SELECT cell_level, cell_id, report_next_end, count(*) AS n,
    sum(y1)::DOUBLE AS cur_sum_target_1, sum(y2)::DOUBLE AS cur_sum_target_2,
    sum(y3)::DOUBLE AS cur_sum_target_3, sum(y4)::DOUBLE AS cur_sum_target_4,
    median(y1)::DOUBLE AS cur_median_target_1, median(y2)::DOUBLE AS cur_median_target_2,
    median(y3)::DOUBLE AS cur_median_target_3, median(y4)::DOUBLE AS cur_median_target_4,
    coalesce(var_samp(y1), 0.0) AS cur_var_target_1, coalesce(var_samp(y2), 0.0) AS cur_var_target_2,
    coalesce(var_samp(y3), 0.0) AS cur_var_target_3, coalesce(var_samp(y4), 0.0) AS cur_var_target_4
  FROM y GROUP BY ALL
)
SELECT s.cell_level::INTEGER AS cell_level, s.cell_id, s.report_next_end, visits.count_trx::BIGINT AS count_trx,
  s.n::BIGINT AS uniq_clients,
  cur_sum_target_1, cur_sum_target_2, cur_sum_target_3, cur_sum_target_4,
  cur_median_target_1, cur_median_target_2, cur_median_target_3, cur_median_target_4,
  cur_var_target_1, cur_var_target_2, cur_var_target_3, cur_var_target_4,
  cur_sum_target_1 / n AS cur_sum_target_1__by_clients, cur_sum_target_2 / n AS cur_sum_target_2__by_clients,
  cur_sum_target_3 / n AS cur_sum_target_3__by_clients, cur_sum_target_4 / n AS cur_sum_target_4__by_clients,
  cur_median_target_1 / n AS cur_median_target_1__by_clients, cur_median_target_2 / n AS cur_median_target_2__by_clients,
  cur_median_target_3 / n AS cur_median_target_3__by_clients, cur_median_target_4 / n AS cur_median_target_4__by_clients,
  cur_var_target_1 / n AS cur_var_target_1__by_clients, cur_var_target_2 / n AS cur_var_target_2__by_clients,
  cur_var_target_3 / n AS cur_var_target_3__by_clients, cur_var_target_4 / n AS cur_var_target_4__by_clients
FROM s JOIN visits USING (cell_level, cell_id, report_next_end)
