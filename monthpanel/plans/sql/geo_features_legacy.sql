{labels},
months AS (SELECT make_date(2022, m::INTEGER, 1) AS first, last_day(make_date(2022, m::INTEGER, 1)) AS e FROM range(1, 13) AS t(m)),
windows AS (
  SELECT e, 'month' AS w, first AS lo FROM months
  UNION ALL SELECT e, 'half' AS w, e - INTERVAL 6 MONTH - INTERVAL 1 DAY AS lo FROM months),
visits AS (SELECT w, e, client_id, geohash_4, geohash_5, geohash_6 FROM geo_events JOIN windows ON event_time >= lo AND event_time <= e),
cells AS (
  SELECT w, e, client_id, level, cell, count(*) AS n FROM (
    SELECT w, e, client_id, 4 AS level, geohash_4 AS cell FROM visits
    UNION ALL SELECT w, e, client_id, 5, geohash_5 FROM visits
    UNION ALL SELECT w, e, client_id, 6, geohash_6 FROM visits)
  WHERE cell IS NOT NULL GROUP BY ALL),
profile AS (
  SELECT w, e, client_id, level, sum(n) AS cnt, sum(n * cell) AS sum, first(cell ORDER BY n DESC, cell) AS mode, count(*) AS nunique,
    max(n) AS cnt_mode, max(n) / sum(n) AS prc_visit
  FROM cells GROUP BY ALL),
clients AS (SELECT client_id, e, bool_or(w = 'month') AS in_month FROM visits GROUP BY client_id, e),
bought AS (
  SELECT w, e, client_id, sum(target_1) AS t1, sum(target_2) AS t2, sum(target_3) AS t3, sum(target_4) AS t4
  FROM labels JOIN windows ON mon >= lo AND mon <= e GROUP BY ALL),
rates AS (
  SELECT w, e, cell, sum(n) AS count_trx, count(*) AS uniq_clients, coalesce(sum(t1), 0) AS t1, coalesce(sum(t2), 0) AS t2,
    coalesce(sum(t3), 0) AS t3, coalesce(sum(t4), 0) AS t4
  FROM cells LEFT JOIN bought USING (w, e, client_id) WHERE level = 4 GROUP BY w, e, cell)
SELECT c.client_id, last_day(c.e + INTERVAL 1 DAY) AS report_next_end,
  {legacy_profile},
  {legacy_rates}
FROM clients c
{legacy_joins}
