rows_ AS (
  SELECT src.*, l.target_1, l.target_2, l.target_3, l.target_4, l.is_target, row_number() OVER () AS rid
  FROM {source} src JOIN labels l ON l.client_id = src.client_id AND l.mon = src.report_next_end
  WHERE src.v IS NOT NULL
),
lc AS (
  SELECT kind, rid, v, 'target_1' AS label, target_1 AS class FROM rows_
  UNION ALL SELECT kind, rid, v, 'target_2', target_2 FROM rows_
  UNION ALL SELECT kind, rid, v, 'target_3', target_3 FROM rows_
  UNION ALL SELECT kind, rid, v, 'target_4', target_4 FROM rows_
  UNION ALL SELECT kind, rid, v, 'is_target', is_target FROM rows_
),
el AS (
  SELECT kind, label, class, i, avg(x) AS x, count(*) AS n
  FROM (SELECT kind, label, class, unnest(v) AS x, generate_subscripts(v, 1) AS i FROM lc)
  GROUP BY ALL
),
cent AS (SELECT kind, label, class, max(n) AS n_rows, list(x ORDER BY i) AS c FROM el GROUP BY ALL),
scored AS (
  SELECT r.rid, r.kind, r.client_id, r.report_next_end, c.label, c.class,
         CASE WHEN list_dot_product(r.v, r.v) = 0 OR list_dot_product(c.c, c.c) = 0 THEN 0.0
              ELSE list_dot_product(r.v, c.c) / (sqrt(list_dot_product(r.v, r.v)) * sqrt(list_dot_product(c.c, c.c))) END AS cs
  FROM rows_ r JOIN cent c ON c.kind = r.kind
),
w AS (
  SELECT r.rid, r.kind, r.client_id, r.report_next_end,
    {cos_pick}
  FROM rows_ r LEFT JOIN scored s ON s.rid = r.rid
  GROUP BY r.rid, r.kind, r.client_id, r.report_next_end
)
