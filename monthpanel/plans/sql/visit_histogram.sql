WITH x AS (SELECT client_id, count(*) AS x FROM geo_events GROUP BY client_id),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
binned AS (
  SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / ((hi - lo) / 10.0)), 9) END::INTEGER AS bin
  FROM x, b
),
bins AS (SELECT i::INTEGER AS bin FROM range(0, 10) t(i))
SELECT bins.bin, (lo + bins.bin * (hi - lo) / 10.0)::DOUBLE AS lower, (lo + (bins.bin + 1) * (hi - lo) / 10.0)::DOUBLE AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin)::BIGINT AS clients
FROM bins, b
