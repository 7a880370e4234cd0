{geo},
f AS (
  SELECT client_id, report_next_end, cell_level::INTEGER AS cell_level, cell_id, count(*)::BIGINT AS freq
  FROM w WHERE time_window = 'month' GROUP BY ALL
),
t AS (
  SELECT client_id, report_next_end, cell_level, count(*)::BIGINT AS cnt_geo, sum(freq)::BIGINT AS sum_geo_trx
  FROM f GROUP BY ALL
)
SELECT f.client_id, f.report_next_end, f.cell_level, f.cell_id, f.freq, t.cnt_geo, t.sum_geo_trx,
       f.freq / t.sum_geo_trx AS prc_use
FROM f JOIN t USING (client_id, report_next_end, cell_level)
