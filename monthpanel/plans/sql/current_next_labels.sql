{labels}
SELECT a.client_id, a.mon,
       a.target_1 AS cur_mon_target_1, a.target_2 AS cur_mon_target_2,
       a.target_3 AS cur_mon_target_3, a.target_4 AS cur_mon_target_4,
       b.target_1 AS next_mon_target_1, b.target_2 AS next_mon_target_2,
       b.target_3 AS next_mon_target_3, b.target_4 AS next_mon_target_4
FROM labels a
LEFT JOIN labels b
  ON a.client_id = b.client_id AND b.mon = last_day(date_trunc('month', a.mon) + INTERVAL 1 MONTH)
