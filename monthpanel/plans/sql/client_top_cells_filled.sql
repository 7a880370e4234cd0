WITH months AS (SELECT make_date(2022, m::INTEGER, 1) AS first FROM range(1, 13) AS t(m)),
cells AS (
  SELECT first, client_id, geohash_4, count(*) AS half, count(*) FILTER (WHERE event_time >= first) AS month
  FROM geo_events JOIN months ON event_time >= first - INTERVAL 5 MONTH AND event_time < first + INTERVAL 1 MONTH
  WHERE geohash_4 IS NOT NULL GROUP BY ALL),
both_windows AS (
  SELECT first, client_id,
    first(geohash_4 ORDER BY half DESC, geohash_4) AS half_cell, max(half) AS half_freq, count(*) AS half_cells, sum(half) AS half_visits,
    first(geohash_4 ORDER BY month DESC, geohash_4) FILTER (WHERE month > 0) AS month_cell, nullif(max(month), 0) AS month_freq,
    nullif(count(*) FILTER (WHERE month > 0), 0) AS month_cells, nullif(sum(month), 0) AS month_visits
  FROM cells GROUP BY first, client_id)
SELECT client_id, last_day(first + INTERVAL 1 MONTH) AS report_next_end,
  half_cell::BIGINT AS geohash_4_ftime, half_freq AS freq_ftime, half_cells AS cnt_geo_ftime, half_visits::BIGINT AS sum_geo_trx_ftime,
  half_freq / half_visits AS prc_use_ftime, month_cell::BIGINT AS geohash_4,
  coalesce(month_freq, median(month_freq) OVER w)::DOUBLE AS freq,
  coalesce(month_cells, median(month_cells) OVER w)::DOUBLE AS cnt_geo,
  coalesce(month_visits, median(month_visits) OVER w)::DOUBLE AS sum_geo_trx,
  coalesce(month_freq / month_visits, median(month_freq / month_visits) OVER w) AS prc_use
FROM both_windows WINDOW w AS (PARTITION BY first)
