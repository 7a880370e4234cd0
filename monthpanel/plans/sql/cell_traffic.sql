{geo_of_year}
SELECT cell_level::INTEGER AS cell_level, cell_id, report_next_end, time_window,
       count(*)::BIGINT AS count_trx, count(DISTINCT client_id)::BIGINT AS uniq_clients
FROM w GROUP BY ALL
