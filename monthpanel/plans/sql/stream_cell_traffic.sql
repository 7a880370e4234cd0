{geo}
SELECT cell_level::INTEGER AS cell_level, cell_id, report_next_end,
       count(*)::BIGINT AS count_trx, count(DISTINCT client_id)::BIGINT AS uniq_clients
FROM w WHERE time_window = 'month' GROUP BY ALL
