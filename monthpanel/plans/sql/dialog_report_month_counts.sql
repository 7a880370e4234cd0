SELECT client_id, last_day(date_trunc('month', event_time) + INTERVAL 1 MONTH) AS report_next_end,
       count(*)::BIGINT AS dialogs, count(*) FILTER (WHERE embedding IS NULL)::BIGINT AS null_embeddings
FROM dialogs GROUP BY ALL
