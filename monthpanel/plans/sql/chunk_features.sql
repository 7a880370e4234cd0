WITH d AS (
  SELECT client_id, event_time, embedding::DOUBLE[] AS v FROM dialogs WHERE embedding IS NOT NULL
),
cal AS (
  SELECT make_date(2022, i::INT + 1, 1)::TIMESTAMP AS mstart,
         make_date(2022, i::INT + 1, 1)::TIMESTAMP + INTERVAL 1 MONTH AS mnext,
         make_date(2022, i::INT + 1, 1)::TIMESTAMP - INTERVAL 5 MONTH AS hstart,
         last_day(make_date(2022, i::INT + 1, 1) + INTERVAL 1 MONTH) AS report_next_end
  FROM range(0, 12) t(i)
),
c AS (
  SELECT client_id, event_time, j::INTEGER AS chunk, v[j * 64 + 1 : (j + 1) * 64] AS x
  FROM d, range(0, 12) t(j) WHERE j < ceil(len(v) / 64)
),
s AS (
  SELECT client_id, event_time, chunk, list_min(x) AS mn, list_max(x) AS mx, list_sum(x) AS sm,
         list_aggregate(x, 'stddev_pop') AS sd, list_avg(x) AS av
  FROM c
),
w AS (
  SELECT s.*, cal.report_next_end, 'month' AS time_window FROM s JOIN cal ON s.event_time >= cal.mstart AND s.event_time < cal.mnext
  UNION ALL
  SELECT s.*, cal.report_next_end, 'half_year' FROM s JOIN cal ON s.event_time >= cal.hstart AND s.event_time < cal.mnext
)
SELECT client_id, report_next_end, time_window, chunk, count(*)::BIGINT AS n_dialogs,
  min(mn) AS min__min, min(mx) AS min__max, min(sm) AS min__sum, min(sd) AS min__std, min(av) AS min__mean,
  max(mn) AS max__min, max(mx) AS max__max, max(sm) AS max__sum, max(sd) AS max__std, max(av) AS max__mean,
  avg(mn) AS mean__min, avg(mx) AS mean__max, avg(sm) AS mean__sum, avg(sd) AS mean__std, avg(av) AS mean__mean,
  sum(mn) AS sum__min, sum(mx) AS sum__max, sum(sm) AS sum__sum, sum(sd) AS sum__std, sum(av) AS sum__mean
FROM w GROUP BY ALL
