WITH g AS (
  SELECT client_id, event_time - lag(event_time) OVER (PARTITION BY client_id ORDER BY event_time) AS gap
  FROM dialogs
)
SELECT client_id, count(*)::BIGINT AS n_dialogs, avg(epoch(gap)) AS mean_gap_seconds FROM g GROUP BY client_id
