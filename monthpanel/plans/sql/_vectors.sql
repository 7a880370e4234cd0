WITH labels AS (
  SELECT client_id, mon,
         max(target_1) AS target_1, max(target_2) AS target_2,
         max(target_3) AS target_3, max(target_4) AS target_4,
         greatest(max(target_1), max(target_2), max(target_3), max(target_4)) AS is_target
  FROM (SELECT * FROM train_targets UNION ALL SELECT * FROM test_targets)
  GROUP BY client_id, mon
),
d AS (
  SELECT 'dialog' AS kind, client_id, last_day(date_trunc('month', event_time) + INTERVAL 1 MONTH) AS report_next_end,
         embedding::DOUBLE[] AS v
  FROM dialogs WHERE embedding IS NOT NULL
),
q AS (
  SELECT 'trx' AS kind, client_id, report_next_end, emb_trx::DOUBLE[] AS v FROM trx_sequence_vectors
  UNION ALL SELECT 'geo', client_id, report_next_end, emb_trx::DOUBLE[] FROM geo_sequence_vectors
)
