WITH k AS (
  SELECT client_id, mon, greatest(max(target_1), max(target_2), max(target_3), max(target_4)) AS is_target
  FROM train_targets GROUP BY ALL
),
c AS (SELECT count(*) FILTER (WHERE is_target = 1) AS n1, count(*) FILTER (WHERE is_target = 0) AS n0 FROM k),
m AS (SELECT CASE WHEN n1 <= n0 THEN 1 ELSE 0 END AS minority, least(n1, n0) AS n_min FROM c),
maj AS (
  SELECT k.*, row_number() OVER (ORDER BY md5(concat_ws(chr(31), '53', client_id, mon::VARCHAR)), client_id, mon) AS rn
  FROM k, m WHERE k.is_target <> m.minority
)
SELECT client_id, mon, is_target FROM k, m WHERE k.is_target = m.minority
UNION ALL
SELECT client_id, mon, is_target FROM maj, m WHERE rn <= floor(m.n_min / 0.5)
