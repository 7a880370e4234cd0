WITH k AS (SELECT client_id, mon, max(target_1) AS target_1 FROM train_targets GROUP BY ALL),
cl AS (SELECT client_id, max(target_1) AS stratum FROM k GROUP BY client_id),
r AS (
  SELECT client_id, stratum,
         row_number() OVER (PARTITION BY stratum ORDER BY md5(concat_ws(chr(31), '53', client_id)), client_id) - 1 AS rk,
         count(*) OVER (PARTITION BY stratum) AS s
  FROM cl
),
sp AS (
  SELECT client_id,
         CASE WHEN rk < ceil(ceil(s * 0.1) / 2) THEN 'val' WHEN rk < ceil(s * 0.1) THEN 'test' ELSE 'train' END AS split
  FROM r
)
SELECT k.client_id, k.mon, sp.split FROM k JOIN sp USING (client_id)
