WITH s AS (
  SELECT 'trx' AS kind, client_id, report_next_end, emb_trx::DOUBLE[] AS v FROM trx_sequence_vectors WHERE emb_trx IS NOT NULL
  UNION ALL
  SELECT 'geo', client_id, report_next_end, emb_trx::DOUBLE[] FROM geo_sequence_vectors WHERE emb_trx IS NOT NULL
),
p AS (
  SELECT kind, client_id, report_next_end, 0 AS part, v AS c FROM s
  UNION ALL
  SELECT kind, client_id, report_next_end, i::INTEGER AS part, v[(i - 1) * 16 + 1 : i * 16] AS c
  FROM s, range(1, 17) t(i) WHERE i <= ceil(len(v) / 16)
)
SELECT kind, client_id, report_next_end, part, list_min(c) AS min_value, list_max(c) AS max_value,
       list_sum(c) AS sum_value, list_aggregate(c, 'stddev_pop') AS std_value, list_avg(c) AS mean_value,
       list_aggregate(c, 'median') AS median_value
FROM p
