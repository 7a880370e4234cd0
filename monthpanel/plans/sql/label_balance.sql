WITH per_set AS (
  SELECT 'train' AS dataset, client_id, mon, max(target_1) t1, max(target_2) t2, max(target_3) t3, max(target_4) t4
  FROM train_targets GROUP BY client_id, mon
  UNION ALL
  SELECT 'test', client_id, mon, max(target_1), max(target_2), max(target_3), max(target_4)
  FROM test_targets GROUP BY client_id, mon
),
long AS (
  SELECT dataset, 'target_1' AS label, t1 AS v FROM per_set
  UNION ALL SELECT dataset, 'target_2', t2 FROM per_set
  UNION ALL SELECT dataset, 'target_3', t3 FROM per_set
  UNION ALL SELECT dataset, 'target_4', t4 FROM per_set
  UNION ALL SELECT dataset, 'is_target', greatest(t1, t2, t3, t4) FROM per_set
)
SELECT dataset, label,
       count(*) FILTER (WHERE v = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE v = 0)::BIGINT AS negatives,
       CASE WHEN count(*) FILTER (WHERE v = 0) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE v = 1) / count(*) FILTER (WHERE v = 0) END AS positives_per_100_negatives
FROM long GROUP BY dataset, label
