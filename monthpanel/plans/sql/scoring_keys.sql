SELECT client_id, last_day(date_trunc('month', max(mon)) + INTERVAL 1 MONTH) AS report_next_end
FROM test_targets GROUP BY client_id
