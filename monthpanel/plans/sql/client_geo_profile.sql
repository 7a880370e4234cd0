{geo},
per_cell AS (
  SELECT client_id, report_next_end, time_window, cell_level, cell_id, count(*) AS n
  FROM w GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, report_next_end, time_window, cell_level
                               ORDER BY n DESC, cell_id) AS rk
  FROM per_cell
),
agg AS (
  SELECT client_id, report_next_end, time_window, cell_level,
         count(*)::BIGINT AS cnt, sum(cell_id)::BIGINT AS sum_ids, count(DISTINCT cell_id)::BIGINT AS nunique
  FROM w GROUP BY ALL
)
SELECT a.client_id, a.report_next_end, a.time_window, a.cell_level::INTEGER AS cell_level, a.cnt, a.sum_ids,
       r.cell_id AS mode_cell, a.nunique, r.n::BIGINT AS cnt_mode, r.n / a.cnt AS prc_visit
FROM agg a JOIN ranked r USING (client_id, report_next_end, time_window, cell_level)
WHERE r.rk = 1
