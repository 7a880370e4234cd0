WITH per_client AS (
  SELECT client_id, last_day(event_time) AS e, 'trx_count' AS feature, count(*)::DOUBLE AS v FROM bank_trx GROUP BY 1, 2
  UNION ALL
  SELECT client_id, last_day(event_time), 'trx_amount', round(sum(amount), 2) FROM bank_trx
  WHERE currency = 11 AND NOT isnan(amount) GROUP BY 1, 2
  UNION ALL SELECT client_id, last_day(event_time), 'visit_count', count(*) FROM geo_events GROUP BY 1, 2
  UNION ALL
  SELECT client_id, last_day(event_time), 'cell_count', count(DISTINCT geohash_4) FROM geo_events
  WHERE geohash_4 IS NOT NULL GROUP BY 1, 2
  UNION ALL SELECT client_id, last_day(event_time), 'dialog_count', count(*) FROM dialogs GROUP BY 1, 2),
vals AS (SELECT * FROM per_client WHERE year(e) = 2022 AND v IS NOT NULL),
months AS (SELECT DISTINCT feature, e AS month_end FROM vals),
base AS (
  SELECT m.feature, m.month_end, v, row_number() OVER (PARTITION BY m.feature, m.month_end ORDER BY v) AS place,
         count(*) OVER (PARTITION BY m.feature, m.month_end) AS total
  FROM months m JOIN vals USING (feature) WHERE vals.e < m.month_end),
cuts AS (
  SELECT feature, month_end, list(DISTINCT v) AS cuts
  FROM base JOIN range(1, 10) r(i) ON place = (i * total + 9) // 10 GROUP BY ALL),
binned AS (
  SELECT c.feature, c.month_end, vals.e = c.month_end AS now, v, len(list_filter(cuts, lambda x: x < v)) AS bin
  FROM cuts c JOIN vals ON vals.feature = c.feature AND vals.e <= c.month_end),
totals AS (
  SELECT feature, month_end, count(*) FILTER (NOT now) AS baseline_rows, count(*) FILTER (now) AS month_rows,
         avg(v) FILTER (NOT now) AS baseline_mean, avg(v) FILTER (now) AS month_mean FROM binned GROUP BY ALL),
shares AS (
  SELECT feature, month_end, count(*) FILTER (NOT now) / any_value(baseline_rows) + 0.000001 AS p,
         count(*) FILTER (now) / any_value(month_rows) + 0.000001 AS q
  FROM binned JOIN totals USING (feature, month_end) GROUP BY feature, month_end, bin)
SELECT month_end, feature, baseline_rows, month_rows, baseline_mean, month_mean, sum((q - p) * ln(q / p)) AS psi
FROM totals JOIN shares USING (feature, month_end) GROUP BY ALL
